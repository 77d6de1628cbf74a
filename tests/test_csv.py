"""CSV sources and staging exports keep quotes, line breaks, spaces and nulls."""

from larder.sources.csv import (
    ORDER_HEADERS, REVIEW_HEADERS, read_csv_export, read_csv_source, write_csv,
)


def test_original_csv_with_quotes_newlines_and_latin1(spark, tmp_path):
    path = tmp_path / "reviews.csv"
    # Made-up review rows in Latin-1 with a quoted comma, doubled quotes and a line break.
    text = (
        "Id,ProductId,UserId,Score,Time,Summary,Text\n"
        '1,P1,A1,5,1600000000,"say ""hi"", ok",plain\n'
        '2,P2,A2,4,1600000001,Tr\xe8s bon,"two\nlines"\n'
        "3,P3,,3,,  padded  ,x\n"
    )
    path.write_bytes(text.encode("latin-1"))
    df = read_csv_source(spark, str(path), REVIEW_HEADERS, encoding="ISO-8859-1")
    rows = sorted(df.collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == [1, 2, 3]
    assert rows[0].summary == 'say "hi", ok'
    assert rows[1].summary == "Très bon" and rows[1].text == "two\nlines"
    assert rows[2].user_id is None and rows[2].summary == "  padded  "
    assert rows[0].helpfulness_numerator is None


def test_line_numbers_follow_file_order_across_files(spark, tmp_path):
    folder = tmp_path / "orders"
    folder.mkdir()
    header = ",".join(ORDER_HEADERS)
    for part in range(3):
        lines = [header] + [",".join([f"{part}-{i}"] + [""] * (len(ORDER_HEADERS) - 1)) for i in range(50)]
        (folder / f"part-{part}.csv").write_text("\n".join(lines) + "\n")
    df = read_csv_source(spark, str(folder), ORDER_HEADERS, multiline=False)
    got = [r.order_id for r in df.orderBy("line_no").collect()]
    assert got == [f"{p}-{i}" for p in range(3) for i in range(50)]


def test_export_round_trip_keeps_null_and_empty_apart(spark, tmp_path):
    rows = [("a", " padded ", None), ("b", "", 'quote " and, comma'), ("c", "line\nbreak", "x")]
    df = spark.createDataFrame(rows, "k string, v string, w string")
    out = str(tmp_path / "export")
    write_csv(df, out)
    back = sorted(tuple(r) for r in read_csv_export(spark, out, ["k", "v", "w"]).collect())
    assert back == sorted(rows)
