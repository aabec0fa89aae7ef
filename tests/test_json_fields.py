import json

from staywatch.operators.json_fields import (
    JsonField,
    compute_field_coverage,
    with_json_fields,
)

FIELD = JsonField("doc", "a.b")

PRESENT_FIELD_CASES = {
    '{"a":{"b":" x\\"\\u00e9\\n"}}': ' x"é\n',
    '{"a":{"b":""}}': "",
    '{"a":{"b":"1.50"}}': "1.50",
    '{"a":{"b":"null"}}': "null",
    '{"a":{"b":1.50}}': "1.5",
    '{"a":{"b":100.00}}': "100",
    '{"a":{"b":1e2}}': "100",
    '{"a":{"b":-1.5E-7}}': "-0.00000015",
    '{"a":{"b":12345678901234567890.10}}': "12345678901234567890.1",
    '{"a":{"b":1.2345678901234567891e5}}': "123456.78901234567891",
    '{"a":{"b":1.50000000000000000001E+0}}': "1.50000000000000000001",
    '{"x":"7\\"-8","y":[-1,true],"a":{"b":0.0120e2}}': "1.2",
    '{"a":{"b":' + "123456789" * 5 + "0}}": "123456789" * 5 + "0",
    '{"a":{"b":1e400}}': "1" + "0" * 400,
    '{"a":{"b":-1e400}}': "-1" + "0" * 400,
    '{"a":{"b":10e-401}}': "0." + "0" * 399 + "1",
    '{"a":{"b":-0e0}}': "0",
    '{"a":{"b":1e99999999999}}': "1e99999999999",
    '{"a":{"b":"Infinity"}}': "Infinity",
    '{"a":{"b":[0.0001, 20000000.5, "3", {"4": -5}]}}': '[0.0001,20000000.5,"3",{"4":-5}]',
    '{"a":{"b":false}}': "false",
    '{"a":{"b":{"z": 1, "y": [2, "é"]}}}': '{"z":1,"y":[2,"é"]}',
    '{"a":{"b":[ ]}}': "[]",
    ' {"a" :\n\t{ "b" : 3}} ': "3",
    json.dumps({"a": {"note": '"b":1' * 20_000, "b": "end"}}): "end",
}
ABSENT_FIELD_DOCS = [
    '{"a":{"b":null}}',
    '{"a":{"B":1}}',
    '{"a":[{"b":1}]}',
    '[{"a":{"b":1}}]',
    "null",
    "7",
]
# Synthetic, intentionally malformed JSON documents.
MALFORMED_DOCS = [
    "",
    "  ",
    '{"a":{"b":1}',
    '{"a":{"b":1}} x',
    '{"a":{"b":1}}]',
    '{"a":{"b":1}},2',
]
MALFORMED_DOCS += [
    '{"a":{"b":1}}{}',
    "{'a':{'b':1}}",
    '{"a":{"b":1,}}',
    '{"a":{"b":NaN}}',
]
MALFORMED_DOCS += ['{"a":{"b":1}},"end of document"] junk']


def documents(spark):
    return spark.createDataFrame(
        zip([*PRESENT_FIELD_CASES, *ABSENT_FIELD_DOCS, *MALFORMED_DOCS, None]),
        "doc string",
    )


def test_extracts_fields_as_strings(spark):
    actual = dict(with_json_fields(documents(spark), {"value": FIELD}).collect())
    assert actual == PRESENT_FIELD_CASES | dict.fromkeys(
        [*ABSENT_FIELD_DOCS, *MALFORMED_DOCS, None]
    )


def test_coverage_counts_every_row_once(spark):
    assert compute_field_coverage(documents(spark), [FIELD]).collect() == [
        (
            "doc",
            "a.b",
            1,
            len(MALFORMED_DOCS),
            len(ABSENT_FIELD_DOCS),
            len(PRESENT_FIELD_CASES),
        )
    ]
