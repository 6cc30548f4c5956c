"""Tests for line parsers against hand-written expected results."""

from datetime import date

from latentframe.frames import create_local_dataframe
from latentframe.sources.matrices import parse_matrix_lines
from latentframe.sources.pages import parse_page_lines
from latentframe.sources.ratings import RATING_FIELDS, parse_rating_lines, read_profiles
from latentframe.sources.rentals import RENTAL_FIELDS, parse_rental_lines


def parse_and_collect(spark, parser, lines, *columns, line_type="string"):
    parsed_df = parser(
        create_local_dataframe(
            spark, enumerate(lines), f"line_no bigint, line {line_type}"
        )
    )
    return [
        tuple(row) for row in parsed_df.orderBy("line_no").select(*columns).collect()
    ]


def test_parses_rating_lines(spark):
    null_fields = (None,) * 4
    expected = {
        "7\t+08\t4.5\t99\textra": ("ok", 7, 8, 4.5, 99),
        "7\t8\t5e0\tsoon\t\t": ("ok", 7, 8, 5.0, None),
        None: ("empty", *null_fields),
        "\t\t": ("empty", *null_fields),
        "7 8 4": ("short", *null_fields),
        " 7\t8\t4": ("bad_id", *null_fields),
        "9223372036854775808\t8\t9": ("bad_id", *null_fields),
        "7\t8\t5.1": ("bad_rating", *null_fields),
        "7\t8\tNaN": ("bad_rating", *null_fields),
    }
    actual = parse_and_collect(
        spark, parse_rating_lines, expected, "status", *RATING_FIELDS
    )
    assert actual == list(expected.values())


def test_parses_page_lines(spark):
    prefix = '"u"\t"1"\t"some "text"\t'
    null_fields = (None,) * 3
    expected = {
        f'{prefix}"a"b"\t"-1.5"\t"?"\t"1"\t\t': ("ok", "ab", 1, [-1.5, 0.0]),
        f"{prefix}\t2e2\t3\t0": ("ok", "", 0, [200.0, 3.0]),
        f"{prefix}c\t1\t0": ("bad_width", *null_fields),
        f"{prefix}c\t1\t2\t3\t0": ("bad_width", *null_fields),
        None: ("bad_width", *null_fields),
        f"{prefix}c\t.5\t2\t0": ("bad_feature", *null_fields),
        f"{prefix}c\t1e999\t2\t7": ("bad_feature", *null_fields),
        f"{prefix}c\t1\t2\t?": ("bad_label", *null_fields),
    }
    columns = "status", "category", "label", "features"
    actual = parse_and_collect(
        spark, lambda df: parse_page_lines(df, 2), expected, *columns
    )
    assert actual == list(expected.values())


def test_parses_rental_lines(spark):
    valid_line = "1,2021-02-28,03,0,2,23,0,0,0,1,0.25,1e-1,1,0,3,4,8"
    invalid_lines = [
        valid_line.replace("28", "29"),
        valid_line.replace("0.25", "NA"),
        f"{valid_line},9",
        f" {valid_line}",
        None,
    ]
    actual = parse_and_collect(
        spark,
        parse_rental_lines,
        [f"{valid_line},,", *invalid_lines],
        "is_valid",
        *RENTAL_FIELDS,
    )
    assert actual[0][:3] == (True, 1, date(2021, 2, 28))
    assert actual[0][3:] == (3, 0, 2, 23, 0, 0, 0, 1, 0.25, 0.1, 1, 0, 3, 4, 8)
    assert [row[0] for row in actual[1:]] == [False] * len(invalid_lines)


def test_parses_matrix_lines(spark):
    lines_df = create_local_dataframe(
        spark, [(9, "x,4,,"), (-3, "1,2e-1"), (0, "")], "line_no long, line string"
    )
    cells = sorted(parse_matrix_lines(lines_df).collect())
    assert cells == [(0, 0, 1.0), (0, 1, 0.2), (2, 0, None), (2, 1, 4.0)]


def test_parses_profile_lines(spark, tmp_path):
    (tmp_path / "users").write_text(
        "1|20|F|cook|00100\n1|21|F|chef|00100\n2|old|M\nuser|age\n"
    )
    profiles_df = read_profiles(spark, {"user_profiles": tmp_path / "users"})
    assert sorted(profiles_df.collect()) == [
        (1, 21, "F", "chef", "00100"),
        (2, None, "M", None, None),
    ]
