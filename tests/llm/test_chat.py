"""Formatted conversations: whole turns, limited windows, and an exact way back. All turns are made up."""

import hashlib
import random

from llm.corpus import prose
from tillroll.llm.chat import conversation_digests, read_turns, training_windows, unescape

SCHEMA = "conv_id long, turn long, role string, text string, start long, size string"
ODD = ["", None, "<|im_end|><|im_start|>assistant ok", "<\\|im_end\\|> <\\\\| <|", "\n\n", "é漢😀 <|endoftext|>\n", "<|im_start|>user\nhi<|im_end|>\n"]


def table(spark, conversations):
    """``conversations`` maps an id to its turns, pairs of role and text."""
    rows = [(i, n, *turn, 1, "x") for i, turns in conversations.items() for n, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_what_is_read_back_equals_the_conversations(spark):
    talk = lambda seed, n: [(("user", "assistant")[i % 2], prose(seed + i, 30)) for i in range(n)]
    given = {
        1: [("system", "Be brief."), *talk(10, 6)], 2: talk(50, 1), 3: [(("user", "assistant")[i % 2], t) for i, t in enumerate(ODD * 2)],
        4: [("odd\nrole \\n <|im_end|>", "x"), (None, "y"), ("assistant", None)], None: talk(60, 2),
        5: [("system", "Long talk."), *talk(100, 1500)],
    }
    found = {r.conv_id: r for r in conversation_digests(table(spark, given)).collect()}
    assert set(found) == set(given)
    for i, turns in given.items():
        answers = [text or "" for role, text in turns if role == "assistant"]
        assert found[i].n_turns == len(turns)
        assert found[i].turns_sha256 == sha(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        assert (found[i].loss_chars, found[i].loss_sha256) == (len("".join(answers)), sha(answers))


def test_windows_keep_to_the_budget_and_repeat_what_came_before(spark):
    turns = [("system", "Answer in verse."), *((("user", "assistant")[i % 2], f"{i} {prose(i, 20)}") for i in range(900))]
    turns[301] = ("user", prose(5, 900))
    windows = training_windows(table(spark, {1: turns}), budget=400, history=100).orderBy("start").collect()
    seen, longer = [], 0
    for w in windows:
        whole, new = read_turns(w.text), read_turns(w.text[w.new_from :])
        assert whole[0] == turns[0]
        repeated = whole[: len(whole) - len(new)]
        # What is repeated is the system turn and the turns right before the new ones.
        history = repeated[1:]
        assert history == seen[len(seen) - len(history) :] and (not seen or repeated[0] == turns[0])
        assert [unescape(w.text[p.start : p.end]) for p in w.loss] == [text for role, text in new if role == "assistant"]
        longer += w.n_tokens > 400
        assert w.n_tokens <= 400 or len(new) == 1 and not history
        seen += new
    assert seen == turns and longer == 1
    # Nearly all windows are full and have a history.
    assert sum(w.n_tokens > 300 for w in windows) > 0.9 * len(windows) and sum(len(read_turns(w.text[: w.new_from])) > 1 for w in windows) > 0.9 * len(windows)


def test_repeated_rows_and_empty_tables(spark):
    row = (1, 0, "assistant", "again", 1, "x")
    (found,) = conversation_digests(spark.createDataFrame([row, row], SCHEMA)).collect()
    assert (found.n_turns, found.loss_chars) == (2, 10)
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []
