"""Text must survive a delimited file unchanged."""

import pytest
from lakeshore.session import run_folder
from lakeshore.sources.files import scan_csv, write_csv

TEXTS = ["  outer spaces ", "", None, 'say "hi"', 'back\\slash"', "two\nlines", "a,b|c", "\\", "carriage\rreturn", '"']


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_text_survives(spark, compression):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    path = run_folder(spark, "delimited")
    write_csv(rows, path, ["id", "text"], compression=compression)
    back = scan_csv(spark, path, rows.schema, exact=True)
    assert [r.text for r in back.orderBy("id").collect()] == TEXTS
