"""Column expressions on hand-written rows, including odd ones."""


from reelbase.functions.columns import (
    blank_to_null,
    is_json_object,
    join_field,
    placeholders_to_null,
    split_tokens,
    text_match,
    token_match,
)


def test_blank_to_null(spark):
    df = spark.createDataFrame([("a",), ("",), ("   ",), ("\t",), (None,), (" x ",)], "s string")
    got = [r[0] for r in df.select(blank_to_null("s")).collect()]
    assert got == ["a", None, None, "\t", None, " x "]


def test_join_field_skips_null_names_keeps_empty(spark):
    df = spark.createDataFrame(
        [([("a",), (None,), ("",), ("b",)],), ([],), (None,), ([(" ",)],)],
        "arr array<struct<name string>>")
    got = [r[0] for r in df.select(join_field("arr")).collect()]
    assert got == ["a||b", None, None, None]


def test_split_tokens(spark):
    df = spark.createDataFrame([("a||b",), (None,), ("  ",), ("x",)], "s string")
    got = [r[0] for r in df.select(split_tokens("s")).collect()]
    assert got == [["a", "", "b"], [], [], ["x"]]


def test_token_and_text_match(spark):
    df = spark.createDataFrame([("Action|Drama",), ("Live Action",), (" Action",), (None,)],
                               "g string")
    got = [r[0] for r in df.select(token_match(split_tokens("g"), "action")).collect()]
    assert got == [True, False, False, False]
    got = [r[0] for r in df.select(text_match("g", "ACTION")).collect()]
    assert got == [True, True, True, None]


def test_placeholders(spark):
    df = spark.createDataFrame([("TBD",), ("Unknown soldier",), (" n/a  ",), ("",), (None,),
                                ("null",)], "s string")
    got = [r[0] for r in df.select(placeholders_to_null("s")).collect()]
    assert got == [None, "Unknown soldier", None, None, None, None]


def test_is_json_object(spark):
    # Made-up reply bodies for the test, one of them deliberately truncated.
    df = spark.createDataFrame([("{}",), ('{"id": 1}',), ('{"id": 1, "x": [1',), ("[1]",),
                                ("",), (None,), ("oops",)], "b string")
    got = [r[0] for r in df.select(is_json_object("b")).collect()]
    assert got == [True, True, False, False, False, False, False]


def test_expressions_are_jvm_side(spark):
    df = spark.createDataFrame([("a|b",)], "s string")
    plan = df.select(token_match(split_tokens("s"), "a"), blank_to_null("s"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_json_object_must_stand_alone(spark):
    df = spark.createDataFrame([('{"a": 1}',), ('{"a": 1} more',), ('{"a": 1}, {"b": 2}',), ("[1]",), (None,)], "b string")
    assert [r[0] for r in df.select(is_json_object("b")).collect()] == [True, False, False, False, False]
