"""Read and write options for lake tables stored as CSV files with headers."""

from __future__ import annotations

from uuid import uuid4

# These options let any string round-trip, including surrounding whitespace, quotes, line breaks and empty strings.
_COMMON_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so cap the file size instead.
LOSSLESS_WRITE_OPTIONS = {**_COMMON_OPTIONS, "maxRecordsPerFile": 2_000_000}

# The reader converts unquoted empty fields and any string equal to `nullValue` to null. A sentinel that never occurs
# in the data keeps quoted empty strings distinct from null.
LOSSLESS_READ_OPTIONS = {
    **_COMMON_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "nullValue": uuid4().hex,
}
