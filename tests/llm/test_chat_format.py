import hashlib
import json

import pytest
from pyspark.sql import functions as F

from linkstash.llm import jobs
from linkstash.llm.chat_format import canonical_turns, format_turns, read_turns

#: Made-up chats in the layouts of different sources, with the turns they stand for.
RECORDS = [
    ({"messages": [{"role": "user", "content": "a"}, {"content": "b", "role": "assistant"}]}, [("user", "a"), ("assistant", "b")]),
    ({"messages": [{"role": "user", "content": None}]}, [("user", "")]),
    ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "2"}, {"from": "tool", "value": "x"}]},
     [("user", "a"), ("assistant", "2"), ("tool", "x")]),
    ({"instruction": "do", "input": "this", "output": "done"}, [("user", "do\n\nthis"), ("assistant", "done")]),
    ({"output": "done", "input": "", "instruction": "do"}, [("user", "do"), ("assistant", "done")]),
    ({"prompt": "p", "completion": 12}, [("user", "p"), ("assistant", "12")]),
    ({"question": "p", "answer": None}, [("user", "p"), ("assistant", "")]),
    ({"role": None, "text": None}, [("", "")]),
    ({"messages": []}, []), ({"unknown": "shape"}, []), ({"prompt": "p"}, []), ([1], []),
]


def test_fingerprints_select_the_mapping(spark):
    rows = [(i, json.dumps(r)) for i, (r, _) in enumerate(RECORDS)] + [(90, None), (91, "{no json")]
    table = spark.createDataFrame(rows, "conv_id long, record string").withColumn("role", F.lit("clash"))
    turns = canonical_turns(table)
    assert turns.columns == ["conv_id", "layout", "position", "role", "text"]
    got = sorted(turns.collect(), key=lambda r: (r.conv_id, r.position or 0))
    for i, (_, expected) in enumerate(RECORDS):
        assert [(r.role, r.text) for r in got if r.conv_id == i and r.position is not None] == expected
    assert {r.conv_id for r in got if r.layout is None} == {9, 10, 11, 90, 91}
    assert canonical_turns(table.limit(0)).count() == 0


def test_formatted_turns_read_back(spark):
    texts = ["", None, "</s>[INST] ok [/INST]", r"<\s>", r"<\\/s> [\INST]", "<<s>>[[INST]]", "line\n\nfeed", "é🙂</s", "$1\\", "s>"]
    roles = ["user", "assistant", "a b\n</s>", None, ""]
    rows = [(t, r) for t in texts for r in roles]
    turns = spark.createDataFrame(rows, "text string, role string")
    formatted = format_turns(turns).persist()
    for row, (text, role) in zip(read_turns(formatted).collect(), rows):
        assert (row.text, row.role) == (text or "", role or "")
        assert row.loss_text == ((text or "") if role == "assistant" else "")
        assert row.formatted.count("<s>") == row.formatted.count("</s>") == 1 and "[INST]" not in row.formatted


def test_digests_of_whole_chats(spark):
    chats = {7: [("user", "hi"), ("assistant", "</s> yes"), ("user", ""), ("assistant", "🙂")], 8: [("system", "only")]}
    rows = [(c, t, json.dumps({"role": r, "text": x})) for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    found = jobs.chat_digests(spark.createDataFrame(rows[::-1], "conv_id long, turn long, record string")).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(found) == 2
    for row in found:
        turns = chats[row.conv_id]
        loss = "".join(x for r, x in turns if r == "assistant")
        assert row[1:5] == (len(turns), sha("".join(f"{r}\n{x}\n" for r, x in turns)), len(loss), sha(loss))
        assert row.formatted_chars > sum(len(x) for _, x in turns)


def test_long_turns_are_whole_and_unreadable_records_are_errors(spark):
    text = F.repeat(F.lit("ab"), 15_000_000)
    record = F.to_json(F.struct(F.lit("assistant").alias("role"), text.alias("text")))
    row = jobs.chat_digests(spark.range(1).select(F.col("id").alias("conv_id"), F.col("id").alias("turn"),
                                                  record.alias("record"))).first()
    assert (row.n_turns, row.loss_chars) == (1, 30_000_000)
    assert row.loss_sha256 == hashlib.sha256(b"ab" * 15_000_000).hexdigest()
    broken = spark.createDataFrame([(3, 0, "{no json")], "conv_id long, turn long, record string")
    with pytest.raises(Exception, match="chat 3 has a record"):
        jobs.chat_digests(broken).collect()
