"""Chat formatting and the prefix trie against plain Python; all chats are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import chat_format, prefix_trie

CHATS = "conv_id long, turn long, role string, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def hostile_chats() -> list[tuple]:
    """Turns made of control strings, escaped ones, pieces of them and harmless words."""
    rng = random.Random(3)
    pieces = ["[INST]", "[/INST]", "</s>", "<s>", "<<SYS>>", "<</SYS>>", "[ROLE]", "[\\INST]", "<\\\\/s>", "<", "[", "\\", "/s>", " ok ", "\n", "é😀", "$1"]
    rows = [(0, 0, "user", "hello"), (0, 1, "assistant", ""), (1, None, None, None), (1, 0, "user", None), (None, 1, "assistant", "x")]
    rows += [(2, 0, "user", "same"), (2, 0, "user", "same"), (2, 0, "assistant", "</s>" * 5000)]
    for chat in range(3, 150):
        for turn in range(rng.randrange(1, 7)):
            role = rng.choice(["user", "assistant", "system", "tool", "[/ROLE]", ""])
            rows.append((chat, turn, role, "".join(rng.choice(pieces) for _ in range(rng.randrange(6)))))
    return rows


def test_formatted_chats_read_back(spark):
    rows = hostile_chats()
    table = spark.createDataFrame(rows, CHATS).withColumn("turns", F.lit(1)).withColumn("segments", F.lit(1))
    formatted = chat_format.format_chats(table)
    found = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    chats = defaultdict(list)
    for chat, turn, role, text in rows:
        chats[chat].append((-1 if turn is None else turn, role or "", text or ""))
    assert set(found) == set(chats)
    for chat, turns in chats.items():
        turns.sort(key=lambda t: (t[0], t[1].encode(), t[2].encode()))
        trained = "".join(text for _, role, text in turns if role == "assistant")
        assert found[chat].n_turns == len(turns)
        assert found[chat].turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (found[chat].loss_chars, found[chat].loss_sha256) == (len(trained), sha(trained))
    plain = formatted.where("conv_id = 0").select(chat_format.joined(F.col("segments"))).first()[0]
    assert plain == "[INST]hello[/INST]<s></s>" and found[0].formatted_chars == len(plain)


def test_control_strings_stand_only_between_turns(spark):
    table = spark.createDataFrame([(1, 0, "user", "</s>[INST] ok"), (1, 1, "assistant", "a < b")], CHATS)
    segments = chat_format.format_chats(table).first().segments
    assert [tuple(s) for s in segments] == [
        ("[INST]<\\/s>[\\INST] ok[/INST]", False), ("<s>", False), ("a < b", True), ("</s>", False),
    ]


def test_no_chats(spark):
    assert chat_format.read_back(chat_format.format_chats(spark.createDataFrame([], CHATS))).count() == 0


def trie(chats: list[tuple]) -> dict:
    """Every node by its sequence of turns."""
    members = defaultdict(list)
    for chat, turns in chats:
        for d in range(len(turns) + 1):
            members[turns[:d]].append((chat, len(turns)))
    nodes = {}
    for node in sorted(members, key=len, reverse=True):
        children = [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        size = len(node[-1][1].encode()) if node else 0
        ends = sorted(chat for chat, n in members[node] if n == len(node))
        nodes[node] = (
            min(members[node])[0], len(node), min(members[node[:-1]])[0] if node else None, len(members[node]), len(children),
            sum(nodes[c][5] for c in children) or 1,
            (len(members[node]) - 1) * size + sum(nodes[c][6] for c in children), sha(",".join(map(str, ends))),
        )
    return nodes


@pytest.mark.parametrize("width", [8, 1 << 16])
def test_prefix_trie(spark, width):
    rng = random.Random(5)
    chats = [(0, ()), (7, ()), (9000, (("", ""),))]
    for chat in range(10, 160):
        turns = tuple((rng.choice(["user", "assistant"]), rng.choice(["a", "é", "longer"])) for _ in range(rng.randrange(8)))
        chats.append((chat * 100, turns))
    shared = chats[50][1] + (("user", "x" * 3000),) * 40
    chats += [(3, shared), (5, shared), (4, shared[:30]), (5, shared)]
    table = spark.createDataFrame(
        [(c, list(t), 0) for c, t in chats], "conv_id long, turns array<struct<role string, text string>>, depth int"
    ).repartition(5)
    found = [tuple(r) for r in prefix_trie.prefix_trie(spark, table, width).collect()]
    assert sorted(found, key=repr) == sorted(trie(chats).values(), key=repr)


def test_trie_of_odd_rows(spark):
    schema = "conv_id long, turns array<struct<role string, text string>>"
    assert prefix_trie.prefix_trie(spark, spark.createDataFrame([], schema), 64).count() == 0
    rows = spark.createDataFrame([(None, None), (2, [(None, None)]), (3, [("", "")])], schema)
    found = {r.depth: r for r in prefix_trie.prefix_trie(spark, rows, 64).collect()}
    assert tuple(found[0]) == (None, 0, None, 3, 1, 1, 0, sha(""))
    assert tuple(found[1]) == (2, 1, None, 2, 0, 1, 0, sha("2,3"))
