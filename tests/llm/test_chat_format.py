from __future__ import annotations

import hashlib
from collections import defaultdict

from histloom.llm import chat_format as cf

# chat turns made up for the test, with every control string the template has
TEXTS = ["hello", "", None, cf.TURN, cf.SAYS + "x", cf.PART, cf.END, "\\", "\\\\", "<", "|", "<\\|", "<\\\\|end|>", "a\nb\r\n", "é中\U0001f600", "<|turn|>assistant<|says|>no", "$1 \\$1"]


def rows():
    out = []
    for conv in range(40):
        for turn in range(1 + conv % 7):
            role = ("system", "user", "assistant", "assistant", "user", None, "tool<|end|>\\")[(conv * 3 + turn * 2) % 7]
            out.append((conv, turn, role, TEXTS[(conv * 5 + turn * 3) % len(TEXTS)]))
    return out + [(50, 0, "assistant", TEXTS[k % len(TEXTS)]) for k in range(30)] + [(51, 0, "user", "same"), (51, 0, "user", "same")]


def test_round_trip_and_digests(spark):
    frame = spark.createDataFrame(rows(), "conv_id long, turn long, role string, text string").repartition(3)
    expected = defaultdict(list)
    for conv, turn, role, text in sorted(rows(), key=lambda r: (r[0], r[1], r[2] or "", r[3] or "")):
        expected[conv].append((role or "", text or ""))
    formatted = cf.format_conversations(frame)
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", cf.read_back(formatted.formatted).alias("turns")).collect()}
    assert got == expected
    digests = {r.conv_id: r for r in cf.conversation_digests(frame).collect()}
    for conv, turns in expected.items():
        said = "".join(t for r, t in turns if r == "assistant")
        whole = "".join(f"{r}\n{t}\n" for r, t in turns)
        r = digests[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())


def test_adjacent_turns_of_a_role_share_a_block(spark):
    frame = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id long, turn long, role string, text string")
    row = cf.format_conversations(frame).first()
    assert row.formatted == "<|turn|>user<|says|>a<|part|>b<|end|>\n<|turn|>assistant<|says|>c<|end|>\n"
    assert [s.text for s in row.segments if s.learned] == ["c"]
    assert cf.format_conversations(frame.limit(0)).count() == 0
