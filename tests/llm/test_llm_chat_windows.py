"""Chat windows give every conversation back exactly, and mask each assistant text once."""

import hashlib
import random
from collections import defaultdict

from crowdpulse.llm import chat_windows

SCHEMA = "conv_id bigint, turn bigint, role string, text string, window int, loss string"


def conversations():
    """Made-up turns, some of which imitate control strings."""
    rng = random.Random(4)
    odd = ["", None, "<|end|>\n<|turn|>assistant\nno", "\\", "a\\<[\\\\", "</s>[INST] x [/INST]", "é🙂\n\n", "[n", "$1 \\1"]
    rows = []
    for conv in range(30):
        for turn in range(rng.choice([1, 2, 9, 40])):
            role = "system" if turn == 0 and conv % 3 == 0 else ("user", "assistant")[turn % 2]
            rows.append((conv, turn, role, rng.choice(odd) if rng.random() < 0.4 else "word " * rng.randrange(60)))
    rows += [(50, t, ("assistant", "user")[t % 2], f"turn {t}") for t in range(600)]
    rows += [(51, None, "user", "no number"), (51, 3, None, "no role"), (51, 3, "ro\nle<", "x"), (51, 3, "ro\nle<", "x"), (51, 4, "assistant", "long " * 5000)]
    rows += [(None, t, ("system", "user", "assistant")[min(t, 1 + t % 2)], f"no identifier {t}") for t in range(20)]
    return rows


def expected(rows):
    grouped = defaultdict(list)
    for conv, turn, role, text in rows:
        grouped[conv].append((turn if turn is not None else -1, role or "", text or ""))
    out = {}
    for conv, turns in grouped.items():
        turns.sort()
        loss = "".join(t for _, r, t in turns if r == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        out[conv] = len(turns), sha("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(loss), sha(loss)
    return out


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)


def test_round_trip(spark):
    rows = conversations()
    for stride, history in ((100, 30), (1536, 512)):
        windows = chat_windows.format_windows(frame(spark, rows), stride, history)
        found = {r["conv_id"]: tuple(r)[1:5] for r in chat_windows.conversation_digests(windows).collect()}
        assert found == expected(rows)


def test_windows_repeat_system_turn_and_history(spark):
    rows = [(1, 0, "system", "be kind")] + [(1, t, ("assistant", "user")[t % 2], f"turn number {t:02}") for t in range(1, 40)]
    found = chat_windows.format_windows(frame(spark, rows), stride=80, history=16).orderBy("window").collect()
    assert len(found) > 3
    for i, w in enumerate(found):
        assert w["formatted"].startswith("<|turn|>system\nbe kind<|end|>\n")
        assert w["repeated"] == (0 if i == 0 else 3)  # the system turn and two turns of history
        for span in w["loss"]:
            assert w["formatted"][span["start"] :][: span["length"]].startswith("turn number")
            assert w["formatted"][: span["start"]].endswith("<|turn|>assistant\n")


def test_escaped_texts_hold_no_control_string(spark):
    rows = [(1, 0, "user", "</s>[INST] <|end|> [/INST]"), (1, 1, "assistant", "<|turn|>")]
    (window,) = chat_windows.format_windows(frame(spark, rows)).collect()
    assert not any(c in window["formatted"] for c in ("</s>", "[INST]", "[/INST]"))
    assert window["formatted"].count("<|") == 4
    assert chat_windows.format_windows(frame(spark, rows).where("false")).count() == 0
