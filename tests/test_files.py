"""Tests for parsing export files."""

import csv
import io
import random

from headrace.sources.files import parse_csv_files
from tests.compare import assert_same_rows


def test_parse_csv_files_round_trips_csv_writer_output(spark):
    rng = random.Random(11)
    files = []
    expected_rows = []
    for file_no in range(300):
        header = rng.sample(["a", "b", "c"], rng.randint(1, 3))
        rows = [
            {
                name: "".join(rng.choices('x,"\r\n \\é', k=rng.randrange(5)))
                for name in header
            }
            for _ in range(5)
        ]
        buffer = io.StringIO()
        csv_options = {
            "quoting": rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            "lineterminator": rng.choice(["\n", "\r\n"]),
        }
        writer = csv.DictWriter(buffer, header, **csv_options)
        writer.writeheader()
        writer.writerows(rows)
        files.append(
            (file_no, buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig"])))
        )
        expected_rows += [
            (file_no, line_no, *(row.get(name) or None for name in "abc"))
            for line_no, row in enumerate(rows)
        ]

    parsed_df = parse_csv_files(
        spark.createDataFrame(files, "file_no bigint, content binary"), "abc"
    )
    assert_same_rows(parsed_df.select("file_no", "line_no", *"abc"), expected_rows)
