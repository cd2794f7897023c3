"""Chat windows: exact round trips of made-up turns, targets once each, budgets kept."""

import hashlib
import random

from lakeforge.llm import chat
from lakeforge.llm.tokens import encoder, tokenizer_path

#: Made up, with the template's own marks inside.
ODD = ["", "\\", "\\\\### Assistant: </turn> ok", "</turn>\n### user: hi</turn>", "####", "#", "a:b", "</turn", "<", "é\n\n", "\\c\\#", "##\\##"]


def test_marks_inside_texts_are_reversible():
    for role in [*ODD, "assistant", ": "]:
        for text in ODD:
            line = chat.format_turn(role, text)[0]
            assert chat.read_turns(line * 2) == [(role, text)] * 2


def test_windows_hold_every_turn_once(spark):
    rng = random.Random(5)
    turns = {}
    for conv in [*range(12), None]:
        roles = (["system"] if rng.random() < 0.5 else []) + ["user", "assistant"] * rng.randrange(1, 30)
        turns[conv] = [(role, rng.choice([*ODD, "some longer words here " * rng.randrange(30)])) for role in roles]
    rows = [(c, i, r, t or None) for c, own in turns.items() for i, (r, t) in enumerate(own)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as window")
    windows = chat.chat_windows(frame, tokenizer_path("word_bpe_49k.json"), budget=200, history=60)
    found = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    assert len(found) == len(turns)
    for conv, own in turns.items():
        learned = "".join(t for r, t in own if r == "assistant")
        row = found[conv]
        assert row.n_turns == len(own) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    for w in windows.collect():
        read = chat.read_turns(w.text)
        assert w.n_tokens <= 200 or len(read) - w.n_repeated == 1
        if turns[w.conv_id][0][0] == "system":
            assert read[0] == turns[w.conv_id][0]
    assert chat.conversation_digests(chat.chat_windows(frame.limit(0), tokenizer_path("word_bpe_49k.json"))).count() == 0


def test_windows_keep_their_budget_as_written(spark):
    # Made-up turns full of characters that are escaped.
    text = "\\frac{a}{b} ## heading \\alpha \\\\ </turn> " * 8
    rows = [(1, i, "a longer role name" if i % 2 else "assistant", text) for i in range(60)]
    path = tokenizer_path("word_bpe_49k.json")
    windows = chat.chat_windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), path).collect()
    encode = encoder(path).encode_whole
    assert len(windows) > 3
    assert all(len(encode(w.text)) // 4 == w.n_tokens <= 2048 for w in windows)
