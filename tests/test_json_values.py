import json
import random
import re

import pytest

from tallyhouse.functions.json_values import where_json_equals, with_json_values
from tests.helpers import assert_same_rows, make_df, get_query_plan, to_tuples

PATHS = {"a": "a", "b": "b", "a_b": "a.b", "a_b_a": "a.b.a"}
ARRAY_INDEX_PATHS = {
    "a_0": "a[0]",
    "a_b_1": "a.b[1]",
    "b_0_a": "b[0].a",
    "b_1_0": "b[1][0]",
}


class RawJsonNumber(str):
    """A JSON number that preserves its original text representation."""


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{compact(name)}:{compact(member)}" for name, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        str(value)
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def reference_extract_json(text, path, scalars_only):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None
    for segment in re.findall(r"\w+", path):
        children = (
            {str(index): item for index, item in enumerate(value)}
            if isinstance(value, list)
            else value
        )
        value = children.get(segment) if isinstance(children, dict) else None
    if value is None or (scalars_only and isinstance(value, dict | list)):
        return None
    return str(value) if isinstance(value, str) else compact(value)


def generate_random_documents(count):
    """Generate synthetic JSON documents, about a quarter of them deliberately corrupted."""
    rng = random.Random(5)
    numbers = [
        "0",
        "-0",
        "7",
        "-12",
        "1.50",
        "-0.0",
        "1e3",
        "2E-7",
        "1e999",
        "12345678.9",
        "1" + "0" * 40,
    ]
    strings = ["", " ", "false", "1.50", "-0", "{x}", "[1]", '{"b":1.0}']
    strings += ['q"\\', "é/外", "\U0001f35c", "\\uD83D", "a\nb", "it's"]

    def generate_value(depth):
        space = rng.choice(["", "", " ", "\n  "])
        kind = rng.choice("oooo" if depth == 0 else "ooansswn" if depth < 3 else "nsw")
        if kind == "o":
            keys = rng.sample("abcA", rng.randint(0, 4))
            return (
                "{"
                + ",".join(
                    f'{space}"{key}":{space}{generate_value(depth + 1)}' for key in keys
                )
                + space
                + "}"
            )
        if kind == "a":
            return (
                "["
                + ",".join(
                    space + generate_value(depth + 1) for _ in range(rng.randint(0, 2))
                )
                + "]"
            )
        if kind == "s":
            return json.dumps(rng.choice(strings), ensure_ascii=rng.random() < 0.5)
        return rng.choice(numbers if kind == "n" else ["true", "false", "null"])

    def corrupt(text):
        non_objects = [None, "", "null", "timed out", f"[{text}]", json.dumps(text)]
        truncated = [text[: rng.randrange(len(text))], text[:-1]]
        suffixed = [
            text + suffix
            for suffix in (
                "}",
                "]",
                " x",
                "\r\n",
                ',"b":1',
                ',"b":1}',
                text,
                f",{text}",
            )
        ]
        edits = [
            ('"', "'"),
            ("true", "tru"),
            ("7", "NaN"),
            (",", ",,"),
            ("\\n", "\n"),
            ("\\n", "\x01"),
            ("]", ",]"),
        ]
        return rng.choice(
            non_objects + truncated + suffixed + [text.replace(*edit) for edit in edits]
        )

    return [
        corrupt(text) if rng.random() < 0.25 else text
        for text in (generate_value(0) for _ in range(count))
    ]


@pytest.mark.parametrize("scalars", [False, True])
@pytest.mark.parametrize(
    "paths", [PATHS, ARRAY_INDEX_PATHS], ids=["members", "subscripts"]
)
def test_extracted_values_match_strict_parser(spark, paths, scalars):
    docs = generate_random_documents(20_000)
    result = with_json_values(
        make_df(spark, zip(docs), "doc STRING"), "doc", paths, scalars=scalars
    )
    assert_same_rows(
        result,
        [
            (
                doc,
                *(
                    reference_extract_json(doc, path, scalars)
                    for path in paths.values()
                ),
            )
            for doc in docs
        ],
    )


@pytest.mark.parametrize(
    "value", ["false", "1.50", "1e3", "-0", "", "é/外", "a\nb", 'q"\\', "{}", "[true]"]
)
def test_json_filter_matches_regardless_of_escaping_and_whitespace(spark, value):
    docs = [
        *generate_random_documents(3000),
        r'{"a":"f\u0061lse"}',
        r'{"a":"é\/外"}',
        '{"a":[ true ]}',
    ]
    result = where_json_equals(
        make_df(spark, zip(docs), "doc STRING"), "doc", "a", value, "a"
    )
    expected = [
        (doc, value) for doc in docs if reference_extract_json(doc, "a", False) == value
    ]
    assert expected
    assert_same_rows(result, expected)


def test_json_filter_pushes_predicate_down_to_scan(spark, tmp_path):
    make_df(spark, [('{"a":false}',)], "doc STRING").write.parquet(f"{tmp_path}/docs")
    result = where_json_equals(
        spark.read.parquet(f"{tmp_path}/docs").repartition(2), "doc", "a", "false", "a"
    )
    assert "StringContains(doc,false)" in get_query_plan(result, "formatted")


def test_extracts_nested_paths_from_multiline_document(spark):
    doc = json.dumps({"status": {"person": {"name": False}}}, indent=2)
    paths = {
        "status": "status",
        "person": "status.person",
        "name": "status.person.name",
    }
    result = with_json_values(
        make_df(spark, [(doc,)], "doc STRING"), "doc", paths
    ).drop("doc")
    assert to_tuples(result) == [
        ('{"person":{"name":false}}', '{"name":false}', "false")
    ]


def test_filter_on_extracted_values_parses_json_once(spark):
    docs_df = spark.range(3).selectExpr("to_json(struct(id AS a, id AS b)) AS doc")
    result = with_json_values(docs_df, "doc", {"a": "a", "b": "b"}).filter(
        "a = '1' OR b = '2' OR a = b"
    )
    assert get_query_plan(result).count("json_tuple") == 1


@pytest.mark.parametrize(
    "path", ["", "a..b", "a[-1]", "a[*]", "a[0", "[0]", "a.*", ".a"]
)
def test_rejects_invalid_json_paths(spark, path):
    with pytest.raises(ValueError, match="dotted path"):
        with_json_values(make_df(spark, [], "doc STRING"), "doc", {"value": path})
