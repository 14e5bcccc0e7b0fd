"""Line validation and parsing on small hand-made inputs with odd rows."""

import math

from tabfit.sources import census, libsvm, song, vectors
from tests.conftest import lines_frame


def _by_id(df, col):
    return {r["line_id"]: r[col] for r in df.collect()}


def test_song_lines_classified(spark):
    texts = [
        "2001,1.23456,-7.5,3",          # valid
        "1987.5, 0.00004 ,2,0.03125\r",  # padded fields, CR, odd year kept
        "2001,2.00005,-2.00005,1e2",    # rounding halves away from zero, exponent
        "year,f1,f2,f3",                # header
        "",                             # empty
        "   \t",                        # white space only
        None,                           # unreadable
        "2001,1,2",                     # too few fields
        "2001,1,2,3,4",                 # too many fields
        "2001,NA,2,3",                  # bad field
        "2001,1e400,2,3",               # overflows: not finite
        "2001,0x1F,2,3",                # hex
        "2001,−1,2,3",             # Unicode minus
        "2001,1.2.3,2,3",               # two points
        "2001,,2,3",                    # empty field
        "2001,1.0d,2,3",                # type suffix
    ]
    df = lines_frame(spark, texts)
    pts = {r["line_id"]: r for r in song.song_points(df, width=3).collect()}
    rej = _by_id(song.song_line_rejects(df, width=3), "reason")
    assert set(pts) == {1, 2, 3}
    assert pts[1]["label"] == 2001.0 and pts[1]["features"] == [1.2346, -7.5, 3.0]
    assert pts[2]["label"] == 1987.5 and pts[2]["features"] == [0.0, 2.0, 0.0313]
    assert pts[3]["features"] == [2.0001, -2.0001, 100.0]
    assert rej == {
        4: "bad_number", 5: "empty", 6: "empty", 7: "empty", 8: "wrong_width", 9: "wrong_width",
        10: "bad_number", 11: "bad_number", 12: "bad_number", 13: "bad_number", 14: "bad_number",
        15: "bad_number", 16: "bad_number",
    }
    assert len(pts) + len(rej) == len(texts)


def test_song_width_profile_counts_numeric_lines(spark):
    df = lines_frame(spark, ["1,2,3,4", "1,2,3,4", "1,2", "x,1", "", "1,2,3,4,5"])
    got = {r["width"]: r["lines"] for r in song.numeric_width_profile(df).collect()}
    assert got == {3: 2, 1: 1, 4: 1}


# The census rows below are made up for the test.
_CENSUS = [
    "41,Private,120000,Masters,14,Divorced,Sales,Unmarried,Black,Female,0,0,45,Canada,<=50K",
    "58,?,90000,Doctorate,16,Married-civ-spouse,?,Husband,White,Male,5000,0,20,?,>50K",
    "41, Private, 120000, Masters, 14, Divorced, Sales, Unmarried, Black, Female, 0, 0, 45, Canada, <=50K",
    "41,Private,120000,Masters,14,Divorced,Sales,Unmarried,Black,Female,0,0,45,Canada,<=50K.",
    "|a comment line",
    "",
    "41,Private,120000,Masters",
    "forty,Private,120000,Masters,14,Divorced,Sales,Unmarried,Black,Female,0,0,45,Canada,<=50K",
    "41,Private,1e3,Masters,14,Divorced,Sales,Unmarried,Black,Female,0,0,45,Canada, <=50K ",
    "41\tPrivate,120000,Masters,14,Divorced,Sales,Unmarried,Black,Female,0,0,45,Canada,<=50K",
    None,
]


def _census_frame(spark):
    df = lines_frame(spark, _CENSUS, split="train")
    # a reloaded copy of line 1 (same line_id, identical row)
    return df.unionByName(df.where("line_id = 1"))


def test_census_records_and_rejects(spark):
    df = _census_frame(spark)
    recs = {r["line_id"]: r for r in census.census_records(df).collect()}
    rej = _by_id(census.census_line_rejects(df), "reason")
    assert set(recs) == {1, 2, 3, 4, 9}
    assert recs[3]["workclass"] == " Private" and recs[3]["age"] == 41.0
    assert recs[9]["fnlwgt"] == 1000.0
    assert rej == {5: "wrong_field_count", 6: "empty", 7: "wrong_field_count", 8: "bad_number", 10: "wrong_field_count", 11: "empty"}


def test_census_encoding_exact_and_trimmed(spark):
    from tabfit.operators.encoding import encode_census

    recs = census.census_records(_census_frame(spark))
    exact = {r["line_id"]: (r["label"], r["features"]) for r in encode_census(recs).collect()}
    trimmed = {r["line_id"]: (r["label"], r["features"]) for r in encode_census(recs, trim=True).collect()}
    assert exact[1] == (1.0, [41, 1, 4, 14, 3, 5, 4, 2, 0, 45, 6])
    assert exact[2] == (0.0, [58, 4, 7, 16, 1, 7, 1, 1, 1, 20, 3])
    assert exact[3] == (1.0, [41, 7, 7, 14, 7, 7, 6, 5, 0, 45, 7])
    assert exact[4] == (0.0, [41, 1, 4, 14, 3, 5, 4, 2, 0, 45, 6])
    assert exact[9][0] == 1.0  # income is stripped before the comparison
    assert trimmed[3] == exact[1]
    assert trimmed[1] == exact[1]


def test_libsvm_lines(spark):
    texts = [
        "1 1:1 3:7",           # valid
        "-1 1:2 2:4 3:7",      # valid
        "3.0\t2:0.5  4:0 ",    # tabs, doubled space, explicit zero
        "2",                   # label only
        "# comment",           # skipped
        "   ",                 # skipped
        None,                  # skipped
        "x 1:2",               # bad label
        "1 0:1.5",             # index 0
        "1 2=1.5",             # '=' for ':'
        "1 2:",                # missing value
        "1 3:1 2:1",           # out of order
        "1 2:1 2:1",           # repeated index
        "nan 1:1",             # bad label
        "1 1:inf",             # bad value
    ]
    df = lines_frame(spark, texts)
    pts = {r["line_id"]: r for r in libsvm.sparse_points(df).collect()}
    rej = _by_id(libsvm.sparse_line_rejects(df), "reason")
    assert pts[1]["indices"] == [0, 2] and pts[1]["values"] == [1.0, 7.0]
    assert pts[3]["label"] == 3.0 and pts[3]["indices"] == [1, 3] and pts[3]["values"] == [0.5, 0.0]
    assert pts[4]["indices"] == [] and pts[4]["values"] == []
    assert set(pts) == {1, 2, 3, 4}
    assert rej == {8: "bad_label", 9: "bad_item", 10: "bad_item", 11: "bad_item", 12: "unordered", 13: "unordered", 14: "bad_label", 15: "bad_item"}


def test_vector_lines(spark):
    texts = [
        "0.5 -1 2e1 1 2 3 4 5",
        "0.5 -1 2e1 1 2 3 4 5\r",
        "0.5  -1 2e1 1 2 3 4 5",
        "0.5\t-1 2e1 1 2 3 4 5",
        "0.5 -1 2e1 1 2 3 4 5 ",
        "0.5 -1 nan 1 2 3 4 5",
        "0.5 -1 2e1 1 2 3 4",
        "",
        None,
    ]
    df = lines_frame(spark, texts)
    pts = {r["line_id"]: r["features"] for r in vectors.dense_vectors(df).collect()}
    rej = _by_id(vectors.vector_line_rejects(df), "reason")
    assert pts == {1: [0.5, -1.0, 20.0, 1, 2, 3, 4, 5], 2: [0.5, -1.0, 20.0, 1, 2, 3, 4, 5]}
    assert rej == {3: "bad_number", 4: "bad_number", 5: "bad_number", 6: "bad_number", 7: "wrong_width", 8: "empty", 9: "empty"}
    assert not math.isnan(sum(pts[1]))
