"""Run with `python -m tillstone`, or pass this file to `spark-submit`."""

from tillstone.cli import main

if __name__ == "__main__":
    main()
