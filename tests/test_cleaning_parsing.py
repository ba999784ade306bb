"""Line cleaning by position, message decoding and strict event parsing."""

import pytest
from pyspark.sql import functions as F

from botsieve.functions import parsing
from botsieve.functions.cleaning import clean_line, is_blank
from botsieve.operators import events as ev

OBJ = '{"key": "value"}'

CLEANING = [
    ("[" + OBJ + "]", OBJ), ("", ""), ("[", ""), ("]", ""), (",", ""), ("[]", ""), ("[,", ""),
    ("[[x]]", "[x]"), ("x],", "x]"), ("x, ", "x, "), ("x,\n", "x,\n"), ("x,\r", "x,\r"),
    (" [x", " [x"), ("[x,]", "x,"), ("{\"ip\": \"é\"},", "{\"ip\": \"é\"}"),
]


def test_clean_line_by_position(spark):
    df = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(CLEANING)], "i int, v string")
    got = dict(df.select("i", clean_line("v").alias("c")).collect())
    for i, (raw, want) in enumerate(CLEANING):
        assert got[i] == want, (raw, got[i], want)


def test_blank_is_json_white_space_only(spark):
    rows = [(" ", True), ("\t\r\n ", True), ("", False), (" x ", False), (" ", False)]
    df = spark.createDataFrame(rows, "v string, want boolean")
    for v, want, got in df.select("v", "want", is_blank("v").alias("got")).collect():
        assert bool(got) == want, repr(v)


EVENT = '{"unix_time": 1700000000, "category_id": 1003, "ip": "10.0.0.1", "type": "view"}'

# Made-up messages covering the shapes a topic can carry.
PARSE_CASES = [
    (EVENT, "valid"),
    ("  " + EVENT + " \r\n", "valid"),
    ('{"type": "click", "ip": " 10.0.0.1", "unix_time": -5, "category_id": 3000000000}', "valid"),
    ('{"unix_time": 1, "category_id": 2, "ip": "a", "type": "x", "ua": {"k": [1, 2]}}', "valid"),
    ('{"unix_time": 1, "category_id": 9223372036854775807, "ip": "", "type": "cl\\u00edck"}', "valid"),
    (EVENT + ",", "invalid"), (EVENT + "]", "invalid"), ("[" + EVENT, "invalid"),
    ("[" + EVENT + "]", "invalid"), (EVENT + " x", "invalid"), (EVENT + EVENT, "invalid"),
    (EVENT + ",\r", "invalid"), (EVENT + ',0]', "invalid"),
    ('{"unix_time": "1700000000", "category_id": 1, "ip": "a", "type": "view"}', "invalid"),
    ('{"unix_time": "2024-03-04T01:33:22Z", "category_id": 1, "ip": "a", "type": "view"}', "invalid"),
    ('{"unix_time": 1.0, "category_id": 1, "ip": "a", "type": "view"}', "invalid"),
    ('{"unix_time": 1e3, "category_id": 1, "ip": "a", "type": "view"}', "invalid"),
    ('{"unix_time": 9223372036854775808, "category_id": 1, "ip": "a", "type": "view"}', "invalid"),
    ('{"unix_time": 1, "category_id": 1, "ip": null, "type": "view"}', "invalid"),
    ('{"unix_time": 1, "category_id": 1, "ip": 7, "type": "view"}', "invalid"),
    ('{"unix_time": 1, "category_id": 1, "ip": "a", "type": null}', "invalid"),
    ('{"unix_time": 1, "ip": "a", "type": "view"}', "invalid"),
    ('{"Unix_time": 1, "category_id": 1, "ip": "a", "type": "view"}', "invalid"),
    ("{'unix_time': 1, 'category_id': 1, 'ip': 'a', 'type': 'view'}", "invalid"),
    ('{"unix_time": 01, "category_id": 1, "ip": "a", "type": "view"}', "invalid"),
    ('{"unix_time": 1, "category_id": 1, "ip": "a", "type": "view",}', "invalid"),
    ("{bad 1709585035", "invalid"), ("null", "invalid"), ("[]", "invalid"), ('"text"', "invalid"),
    (" ", "blank"), ("\t", "blank"), ("", "empty"), (None, "empty"),
]


@pytest.fixture()
def parsed(spark):
    rows = [(0, i, None if v is None else v.encode("utf-8")) for i, (v, _) in enumerate(PARSE_CASES)]
    msgs = spark.createDataFrame(rows, "partition int, offset bigint, value binary") \
        .withColumn("arrival_ts", F.current_timestamp())
    return {r["offset"]: r for r in ev.parse_messages(msgs).collect()}


def test_strict_parse_status(parsed):
    for i, (text, want) in enumerate(PARSE_CASES):
        assert parsed[i]["status"] == want, (text, parsed[i]["status"], parsed[i]["reason"])


def test_reason_set_for_every_non_empty_reject(parsed):
    for i, (_, want) in enumerate(PARSE_CASES):
        if want in ("invalid", "blank"):
            assert parsed[i]["reason"], PARSE_CASES[i]
        else:
            assert parsed[i]["reason"] is None


def test_values_kept_as_text(parsed):
    r = parsed[2]
    assert (r["unix_time"], r["category_id"], r["ip"], r["type"]) == (-5, 3000000000, " 10.0.0.1", "click")
    assert parsed[4]["type"] == "clíck" and parsed[4]["ip"] == ""


def test_event_time_is_utc_epoch(spark, parsed):
    import datetime
    r = parsed[0]
    want = datetime.datetime(2023, 11, 14, 22, 13, 20)
    assert r["event_time"] == want


def test_invalid_utf8_becomes_replacement(spark):
    # A made-up value with a byte that is not valid UTF-8.
    msgs = spark.createDataFrame([(0, 1, b"ab\xffcd")], "partition int, offset bigint, value binary") \
        .withColumn("arrival_ts", F.current_timestamp())
    assert ev.decode_messages(msgs).first()["value"] == "ab�cd"


def test_strict_mode_fails_naming_the_message(spark):
    rows = [(3, 7, EVENT.encode()), (3, 8, b"{bad"), (3, 9, b"")]
    msgs = spark.createDataFrame(rows, "partition int, offset bigint, value binary") \
        .withColumn("arrival_ts", F.current_timestamp())
    with pytest.raises(Exception, match="partition 3, offset 8"):
        ev.strict_events(msgs).collect()
    good = msgs.where("offset <> 8")
    assert [r["offset"] for r in ev.strict_events(good).collect()] == [7]


def test_every_message_lands_in_exactly_one_outcome(spark, data_root):
    from botsieve.sources import tables
    msgs = tables.log_messages(spark, f"{data_root}/odd")
    valid = ev.valid_events(msgs).select("partition", "offset")
    rejected = ev.rejected_messages(msgs).select("partition", "offset")
    empty = ev.parse_messages(msgs).where(F.col("status") == parsing.STATUS_EMPTY) \
        .select("partition", "offset")
    every = valid.unionAll(rejected).unionAll(empty)
    assert every.count() == msgs.count()
    assert every.distinct().count() == msgs.select("partition", "offset").distinct().count()


def test_lenient_compat_parse(spark, data_root):
    from botsieve.plans import topic
    base = f"{data_root}/sf0.001"
    compat = topic.parse_events_compat(spark, base)
    assert [f.dataType.simpleString() for f in compat.schema.fields][2:4] == ["timestamp", "int"]
    from botsieve.sources import tables
    assert compat.count() == ev.drop_empty_messages(tables.log_messages(spark, base)).count()
    # Every strictly valid event with a 32-bit category reads the same way leniently.
    strict = topic.parse_events(spark, base).where(F.abs("category_id") < 2 ** 31) \
        .select("partition", "offset", F.col("event_time").alias("unix_time"),
                F.col("category_id").cast("int").alias("category_id"), "ip", "type")
    assert strict.exceptAll(compat).count() == 0


def _clean_by_rule(line: str) -> str:
    """The cleaning rule stated directly: one leading '[', then one trailing ',' or ']'
    of the original line."""
    out = line[1:] if line.startswith("[") else line
    if line and line[-1] in ",]" and out:
        out = out[:-1]
    return out


def test_cleaning_matches_the_rule_on_random_lines(spark):
    import random
    rnd = random.Random(17)
    alphabet = ["[", "]", ",", "{", "}", " ", "\r", "\n", "a", "é", "\t", '"']
    lines = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 7)))
                    for _ in range(600)})
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = {r["i"]: (r["c"], r["b"]) for r in
           df.select("i", clean_line("v").alias("c"), is_blank("v").alias("b")).collect()}
    for i, line in enumerate(lines):
        blank = bool(line) and all(ch in " \t\r\n" for ch in line)
        assert got[i] == (_clean_by_rule(line), blank), repr(line)


def _valid_by_rule(text):
    """Strict reading with Python's json module: one object, integer and string members."""
    import json
    if text is None or text.strip(" \t\r\n") == "":
        return False
    names = []

    def pairs(items):
        names.extend(k for k, _ in items)
        if len({k for k, _ in items}) != len(items):
            raise ValueError("duplicate member")
        return dict(items)

    def no_constants(x):
        raise ValueError(x)

    try:
        obj = json.loads(text, object_pairs_hook=pairs, parse_constant=no_constants)
    except ValueError:
        return False
    if not isinstance(obj, dict):
        return False
    for k in ("unix_time", "category_id"):
        if type(obj.get(k)) is not int or not -2 ** 63 <= obj[k] < 2 ** 63:
            return False
    return all(type(obj.get(k)) is str for k in ("ip", "type"))


def test_parse_matches_strict_json_on_generated_messages(spark):
    import json
    import random
    rnd = random.Random(23)
    # Made-up messages: log events with shuffled, retyped, missing or extra members,
    # odd white space, framing and trailing text.
    values = [1709510400, -3, 0, 2 ** 63 - 1, 2 ** 63, 1.5, "17", None, True, [1], {"a": 1}]
    texts = []
    for _ in range(800):
        members = {"unix_time": 1709510400 + rnd.randrange(100), "category_id": 1000,
                   "ip": rnd.choice(["10.0.0.1", " 10.0.0.2", "é", ""]),
                   "type": rnd.choice(["click", "view", "Click"])}
        for k in list(members):
            r = rnd.random()
            if r < 0.08:
                del members[k]
            elif r < 0.18:
                members[k] = rnd.choice(values)
        if rnd.random() < 0.2:
            members["ua"] = rnd.choice(values)
        items = list(members.items())
        rnd.shuffle(items)
        sep = rnd.choice([", ", ",", " ,\n"])
        body = "{" + sep.join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in items) + "}"
        if rnd.random() < 0.05 and items:
            k, v = items[0]
            body = body[:-1] + f', {json.dumps(k)}: {json.dumps(v)}' + "}"
        pre, post = rnd.choice(["", " ", "\t", "["]), rnd.choice(["", " ", "\r\n", ",", "]", " x"])
        texts.append(pre + body + post)
    rows = [(0, i, t.encode("utf-8")) for i, t in enumerate(texts)]
    msgs = spark.createDataFrame(rows, "partition int, offset bigint, value binary") \
        .withColumn("arrival_ts", F.current_timestamp())
    got = {r["offset"]: r["status"] == "valid" for r in ev.parse_messages(msgs).collect()}
    wrong = [texts[i] for i in range(len(texts)) if got[i] != _valid_by_rule(texts[i])]
    assert not wrong, wrong[:5]
    assert 100 < sum(got.values()) < len(texts)


def test_text_that_forges_the_end_of_the_value_is_rejected(spark):
    # Made-up hostile message: a whole event, then a fake end and more text.
    texts = [EVENT, EVENT + ',"\\u001f"] trailing rubbish', EVENT + ",1] x"]
    df = parsing.with_event_fields(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert [r["status"] for r in df.select("status").collect()] == ["valid", "invalid", "invalid"]


# Made-up messages near the edge of what the pattern for plain events takes.
PLAIN_CASES = [
    (EVENT, True), (" \r\n" + EVENT.replace(", ", " ,\t") + "\n", True),
    ('{"type":"ip ","ip":"","category_id":-0,"unix_time":-999999999999999999}', True),
    ('{"unix_time": 1, "category_id": 2, "ip": "a: 7, }", "type": "é\U0001f600"}', True),
    ('{"unix_time": 1, "category_id": 2, "ip": "type", "type": "ip"}', False),
    ('{"unix_time": 1234567890123456789, "category_id": 2, "ip": "a", "type": "b"}', False),
    ('{"unix_time": 1, "category_id": 2, "ip": "\\u0061", "type": "\\"b"}', False),
    ('{"unix_time": 1, "category_id": 2, "ip": "' + "a" * 300 + '", "type": "b"}', False),
    ('{"unix_time": 1, "category_id": 2, "ip": "a", "type": "b", "type": "b"}', False),
    ('{"unix_time": 1, "category_id": 2, "ip": "a", "ip": "b"}', False),
    ('{"unix_time": 1, "category_id": 2, "ip": "a" "type": "b"}', False),
    ('{"unix_time": 1, "category_id": 2, "ip": "a", "type": "b",}', False),
    ('{"unix_time": 1, "category_id": 2, "ip": "a", "type": "b"', False),
    ('{"unix_time": 1, "category_id": 2, "ip": "a\tb", "type": "b"}', False),
]


def test_plain_events_are_read_without_json(spark, monkeypatch):
    texts = [text for text, _ in PLAIN_CASES + PARSE_CASES]
    df = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    plain = dict(df.select("i", F.col("text").rlike(parsing.PLAIN_EVENT)).collect())
    assert [plain[i] for i in range(len(PLAIN_CASES))] == [want for _, want in PLAIN_CASES]
    quick = parsing.with_event_fields(df).orderBy("i").collect()
    monkeypatch.setattr(parsing, "PLAIN_EVENT", r"\A\b\B")  # matches nothing, so that all texts are read as JSON
    assert quick == parsing.with_event_fields(df).orderBy("i").collect()
