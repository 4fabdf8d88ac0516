"""Chat formatting and the prefix trie against plain versions; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from procurisk.llm import chat, prefixes

SCHEMA = "conv_id long, turn long, role string, text string, key string, text_sha256 int"
ODD = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<|im_start|", "\\", "", None, "a\nb", "漢字 <|im_end|>", "x" * 30_000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def conversations(seed=1, count=60):
    """Made-up conversations with shared openings, copies, odd texts, nulls and a long one."""
    rng = random.Random(seed)
    openings = [[(rng.choice(["system", "user"]), f"opening {i} {j}") for j in range(9)] for i in range(3)]
    rows = []
    for conv in range(count):
        turns = list(rng.choice(openings)[: rng.randint(0, 9)])
        turns += [(rng.choice(["user", "assistant", None]), rng.choice([*ODD, "one two", "three"])) for _ in range(rng.randint(0, 3))]
        if conv == 7:
            turns += [("user", f"word {n % 3}") for n in range(70)]
        rows += [(conv * 5, t, r, s) for t, (r, s) in enumerate(turns)]
    rows += [(2**60 + 1, 0, "user", "an id beyond what a double holds"), (3, None, "system", "no turn"), (3, 0, "user", "hi")]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, "odd", 7) for r in rows], SCHEMA).repartition(5)


def by_conversation(rows):
    out = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        out[conv].append((role or "", text or ""))
    return out


@settings(deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="<|im_endstar>\\\n a"), st.text(alphabet="<|im_endstar>\\\n a")), max_size=5))
def test_formatted_turns_can_be_read_back(turns):
    form = chat.ChatTemplate()
    parts = [form.segments(*t) for t in turns]
    assert list(form.read("".join(map("".join, parts)))) == turns
    assert all(m not in inside for _, inside, _ in parts for m in form.marks)


def test_templates_are_checked():
    with pytest.raises(ValueError):
        chat.ChatTemplate(turn="<a>{role}{text}\n", marks=("<a>",))
    with pytest.raises(ValueError):
        chat.ChatTemplate(turn="##{role}{text}##", marks=("##",))


def test_conversations_are_formatted(spark):
    rows = [*conversations(), (None, 0, "user", "no id"), (None, 1, "assistant", "none either")]
    got = {r["conv_id"]: r for r in chat.formatted_digests(frame(spark, rows)).collect()}
    want = by_conversation(rows)
    assert set(got) == set(want)
    for conv, turns in want.items():
        said = "".join(t for r, t in turns if r == "assistant")
        roles = [r for r, _ in turns]
        allowed = {("", "system"), ("", "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user")}
        r = got[conv]
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(said), sha(said))
        assert r["in_order"] == all(p in allowed for p in zip(["", *roles], roles))
    assert got[None]["formatted_chars"] == len(
        "<|im_start|>user\nno id<|im_end|>\n<|im_start|>assistant\nnone either<|im_end|>\n"
    )
    assert chat.formatted_digests(frame(spark, rows).limit(0)).count() == 0


def test_segments_carry_their_own_loss_flag(spark):
    rows = [(1, 0, "user", "ask <|im_end|>"), (1, 1, "assistant", "answer")]
    got = chat.format_turns(frame(spark, rows)).collect()
    assert [(r["turn_no"], r["text"], r["learnt"]) for r in got] == [
        (0, "<|im_start|>user\n", False),
        (0, "ask <\\|im_end|>", False),
        (0, "<|im_end|>\n", False),
        (1, "<|im_start|>assistant\n", False),
        (1, "answer", True),
        (1, "<|im_end|>\n", False),
    ]


def trie(paths):
    """The trie's rows, node by node."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in paths.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        words = len([w for w in (node[-1][1] if node else "").translate({c: " " for c in range(9, 14)}).split(" ") if w])
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * words
    for node, convs in members.items():
        ends = sorted(c for c in convs if len(paths[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        yield (
            min(convs), len(node), above, len(convs), len(children[node]), leaves[node], saved[node],
            sha(",".join(map(str, ends))),
        )


@pytest.mark.parametrize("block", [1, 3, 4])
def test_prefix_trie(spark, monkeypatch, block):
    monkeypatch.setattr(prefixes, "IDS", 3)
    rows = conversations(2, 90)
    rows += [(c, t, r, s) for c in range(1001, 1040) for t, (r, s) in enumerate([("user", "same"), ("assistant", "copy")])]
    paths = by_conversation(rows)
    ids = [(c,) for c in [*range(0, 450, 5), 2000, 2001]]
    for (c,) in ids:
        paths.setdefault(c, [])
    got = prefixes.prefix_trie(frame(spark, rows), spark.createDataFrame(ids, "conv_id long"), block)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(trie(paths), key=str)


def test_an_empty_table_has_no_nodes(spark):
    none = frame(spark, conversations()).limit(0)
    assert prefixes.prefix_trie(none).count() == 0
    unnamed = frame(spark, [(None, 0, "user", "nobody's turn")])
    assert prefixes.prefix_trie(unnamed).count() == 0
