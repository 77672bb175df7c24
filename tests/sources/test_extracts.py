from __future__ import annotations

import pytest

from tests.support import assert_same_rows, create_df
from tillstone import Extracts, schemas
from tillstone.sources.delivered_files import get_field, layouts, records


@pytest.mark.parametrize(
    "path",
    ["bronze_order_details.csv", "OrderDetails.csv", "orderdetails/OrderDetails.csv"],
)
def test_csv_columns_are_mapped_to_declared_schema_by_header_name(
    spark, tmp_path, path
):
    (tmp_path / path).parent.mkdir(exist_ok=True)
    (tmp_path / path).write_text(
        'Note,OrderID,OrderDetailID,ProductID,Quantity,UnitPrice,ModifiedDate\r\nx, 7 ,1,n/a, 2,"1,50",\r\n'
    )
    order_details_df = Extracts(spark, str(tmp_path)).bronze("order_details")
    assert order_details_df.schema == schemas.BRONZE["order_details"]
    assert_same_rows(order_details_df, [(1, 7, None, " 2", "1,50", None)])


def test_malformed_records_are_stored_counted_and_excluded_from_bronze(
    spark, lake, tmp_path
):
    # The malformed records in these files are synthetic.
    (tmp_path / "regions").mkdir()
    (tmp_path / "regions/a.csv").write_text(
        'RegionID,RegionName,Country\n1,"North\nCoast",Aland\n2,South,East,Bland\n'
    )
    (tmp_path / "regions/b.csv").write_text(
        "\N{BOM}\r\n\ncountry,region_id,region_name\r\nCeland,3,West", "utf-8"
    )
    (tmp_path / "regions/c.csv").write_text(
        "Country,RegionName,RegionID\nDeland,Inland,4\n"
    )
    (tmp_path / "regions/empty.csv").touch()
    regions_df = Extracts(spark, str(tmp_path), lake).bronze("regions")
    assert_same_rows(regions_df, [(3, "West", "Celand"), (4, "Inland", "Deland")])
    assert_same_rows(
        lake.table("malformed", "extracts/bronze_regions")
        .read()
        .where("file LIKE '%/regions/a.csv'")
        .drop("file"),
        [
            ('1,"North', "bad_quoting"),
            ('Coast",Aland', "bad_quoting"),
            ("2,South,East,Bland", "too_many_fields"),
        ],
    )
    assert lake.latest_report("extract_bronze_regions") == {"malformed_rows": 3}


def test_reads_control_table_from_csv(spark, tmp_path):
    (tmp_path / "ingest_control.csv").write_text(
        "TableName,SourceType,SourceObject,WatermarkColumn,TargetPath,LoadType,IsActive\nGeo,CSV,geo.csv,,geo,Full,1\n"
    )
    control_df = Extracts(spark, str(tmp_path)).ingest_control()
    assert_same_rows(control_df, [("Geo", "CSV", "geo.csv", None, "geo", "Full", True)])


def test_missing_extract_or_column_raises(spark, tmp_path):
    (tmp_path / "Regions.csv").write_text("RegionID,RegionName\n1,North\n")
    with pytest.raises(ValueError, match="country"):
        Extracts(spark, str(tmp_path)).bronze("regions")
    with pytest.raises(FileNotFoundError, match="bronze_orders"):
        Extracts(spark, str(tmp_path)).bronze("orders")


def test_reads_source_files_from_drop_folder(spark, tmp_path):
    for shop in ("north", "south"):
        (tmp_path / "source_files" / shop).mkdir(parents=True)
        (tmp_path / "source_files" / shop / "a+b %.csv").write_text(
            f"shop\n{shop} café\n", encoding="utf-8"
        )
    files_df = Extracts(spark, str(tmp_path)).source_files()
    assert files_df.select("file_id").distinct().count() == 2
    records_df = records(files_df).select("source_object", get_field("shop"))
    assert_same_rows(
        records_df, [("a+b %.csv", "north café"), ("a+b %.csv", "south café")]
    )


def test_malformed_line_is_reported_by_line_number_without_affecting_other_lines(spark):
    # The malformed records in these files are synthetic.
    texts = [
        '\N{BOM}\r\n A ,,a,B\r\n1,2,3,"x,""y"""\n\n"open,2,3,4\n1\n1,2,3,4,5\n"",,, ',
        '"a\n1',
        "a,b\n",
        "",
    ]
    files_df = create_df(
        spark,
        schemas.SOURCE_FILES,
        [(i, "s", None, text) for i, text in enumerate(texts)],
    )
    assert_same_rows(
        layouts(files_df).select("layout"), [(["a", "b"],), ([],), (["a", "b"],), ([],)]
    )
    assert_same_rows(
        records(files_df)
        .where("problem IS NULL")
        .select("line_no", get_field("a"), get_field("b"), get_field("c")),
        [(3, "1", 'x,"y"', None), (8, None, " ", None)],
    )
    assert_same_rows(
        records(files_df)
        .where("problem IS NOT NULL")
        .select("file_id", "line_no", "problem"),
        [
            (0, 5, "bad_quoting"),
            (0, 6, "too_few_fields"),
            (0, 7, "too_many_fields"),
            (1, 2, "bad_quoting"),
        ],
    )
