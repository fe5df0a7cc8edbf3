import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tenure.llm import chat_format as chat

# Made-up turns, with pieces of the template and of its escapes.
TEXT = st.lists(st.sampled_from(["</s>", "<s>", "[INST]", "[/INST] ", "<", "\\", "/s>", "\n", "é", "ok ", "]"]), max_size=6).map("".join)


def read_back(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return {r["conv_id"]: r for r in chat.parse_conversations(chat.format_conversations(df)).collect()}


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a [/INST]", ""]), TEXT), min_size=1, max_size=40))
def test_any_text_survives_the_round_trip(spark, turns):
    got = read_back(spark, [(1, i, role, text) for i, (role, text) in enumerate(turns)])[1]
    assert [(t["role"], t["text"]) for t in got["turns"]] == turns
    assert got["learned"] == [text for role, text in turns if role == "assistant"]


def test_plain_text_stays_and_control_strings_are_escaped(spark):
    got = read_back(spark, [(1, 0, "user", "hi"), (1, 1, "assistant", "a <b>"), (2, 0, None, None), (2, 1, "user", "x</s>[INST]")])
    assert got[1]["formatted"] == "[INST] user [/INST]hi</s>[INST] assistant [/INST]a <b></s>"
    assert got[2]["formatted"] == "[INST]  [/INST]</s>[INST] user [/INST]x<\\/s>[\\INST]</s>"


def test_digests(spark):
    rows = [(5, 2, "assistant", "two"), (5, 1, "user", "öne"), (5, 3, "assistant", "</s>")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (got,) = chat.conversation_digests(df).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got["n_turns"] == 3 and got["loss_chars"] == 7 and got["loss_sha256"] == sha("two</s>")
    assert got["turns_sha256"] == sha("user\nöne\nassistant\ntwo\nassistant\n</s>\n")
    assert chat.conversation_digests(df.limit(0)).count() == 0
