"""Conversation trees, toxicity and filter audits against brute-force versions, on small rows made up for the tests."""

import hashlib
import re
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.filter_audit import audit_filters, shapley_factors
from shelfwise.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from shelfwise.llm.turn_trie import conversation_tree

TURNS = "conv_id bigint, turn int, role string, text string, key string, path string"


def tree_by_hand(rows, ids):
    """The expected rows of the tree, from all beginnings of all conversations."""
    turns = {i: [(r or "", t or "") for _, _, r, t in sorted((x for x in rows if x[0] == i), key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or ""))] for i in ids}
    members = defaultdict(list)
    for i in sorted(ids):
        for depth in range(len(turns[i]) + 1):
            members[tuple(turns[i][:depth])].append(i)
    below = lambda node: [other for other in members if other[: len(node)] == node]
    children = lambda node: [other for other in members if len(other) == len(node) + 1 and other[:-1] == node]
    saves = lambda node: (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
    for node, own in members.items():
        ends = ",".join(str(i) for i in own if len(turns[i]) == len(node))
        yield (
            own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children(node)),
            sum(not children(other) for other in below(node)), sum(map(saves, below(node))), hashlib.sha256(ends.encode()).hexdigest(),
        )


@pytest.mark.parametrize("band", [None, 1, 2, 3])
def test_tree_matches_all_beginnings(spark, band):
    # Turns made up for the test: shared beginnings, a copy, repeated and null turns, a long conversation and null texts.
    say = lambda i, *texts: [(i, k, "user" if k % 2 == 0 else "assistant", text) for k, text in enumerate(texts)]
    rows = [*say(5, "a", "b", "c"), *say(7, "a", "b", "c"), *say(12, "a", "b", "é☃"), *say(9, "a", None), *say(10, *["x"] * 30), *say(11, *["x"] * 25, "y"), *say(20, None)]
    rows += [(30, None, None, "z"), (30, 1, "user", "a"), (30, 1, "user", "a"), (None, 0, "user", "a")]
    frame = spark.createDataFrame([(*row, "k", "p") for row in rows], TURNS)
    ids = {row[0] for row in rows if row[0] is not None} | {3, 4}  # 3 and 4 have no turns
    found = conversation_tree(frame, spark.createDataFrame([(i,) for i in [*ids, None]], "conv_id bigint"), band).collect()
    assert sorted(map(tuple, found), key=str) == sorted(tree_by_hand(rows, ids), key=str)


def test_no_conversations_have_no_tree(spark):
    assert conversation_tree(spark.createDataFrame([], TURNS)).count() == 0


LEXICON = Lexicon.of({"idiot": 5.0, "scum*": 5.0, "trash": 4.0}, exceptions=["trash can", "Scum lake"])


def test_disguised_terms_count_and_excused_ones_do_not(spark):
    # Insults made up for the test, some in disguise.
    texts = ["you idiot", "you 1D10T!", "you іdіоt", "such ＩＤＩＯＴ talk", "scumbags all", "the trash can is full", "on scum lake", "idiotic scumbling is it", "", None, "1010 455", "pure trash"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("SCORE", F.lit("x"))
    found = {row["doc_id"]: row["score"] for row in score_toxicity(frame, LEXICON).collect()}
    toxic = {0, 1, 2, 3, 4, 7, 11}
    assert {k for k, score in found.items() if score > found[8]} == toxic
    assert found[0] == found[1] == found[2] and found[8] == found[9] == found[10] == found[5] == found[6]


def test_longer_texts_need_more_terms(spark):
    frame = spark.createDataFrame([(n, "idiot " + "word " * n) for n in (5, 500, 50_000)], "doc_id int, text string")
    found = [row["score"] for row in score_toxicity(frame, LEXICON).orderBy("doc_id").collect()]
    assert found[0] > found[1] > found[2]


def test_lexicon_is_learned_from_labels(spark):
    # Texts made up for the test; every third toxic one uses another word.
    filler = lambda k, n: " ".join(f"w{chr(97 + (k * j * 7) % 26)}{chr(97 + (k + j) % 26)}" for j in range(n))
    bad = [(k, f"{filler(k, 15)} {('blorp', 'snargling', 'snargler')[k % 3]} {filler(k + 1, 9)}", 1) for k in range(90)]
    good = [(k, filler(k, 30), 0) for k in range(100, 400)]
    frame = spark.createDataFrame([*bad, *good, (None, "blorp", 1)], "doc_id int, text string, toxic int")
    learn = frame.where("doc_id % 4 <> 1")
    lexicon = learn_lexicon(learn, learn.select("doc_id", "toxic"))
    assert {term.strip() for term in lexicon.terms} == {"biorp", "snargi"}  # l is read as i
    scored = score_toxicity(frame.where("doc_id % 4 = 1"), lexicon).collect()
    assert all((row["score"] >= 0.7) == bool(row["toxic"]) for row in scored)
    assert learn_lexicon(frame.limit(0), frame) is None
    assert {row["score"] for row in score_toxicity(frame, None).collect()} == {0.0}


def test_shapley_factors_are_the_counts_of_orders():
    expected = [[0] * 8 for _ in range(3)]
    for order in permutations(range(3)):
        for k, one in enumerate(order):
            before = sum(1 << other for other in order[:k])
            expected[one][before] -= 1
            expected[one][before | 1 << one] += 1
    assert [row[1:] for row in shapley_factors(3)] == [row[1:] for row in expected]


def test_filter_counts_match_running_every_order(spark):
    varied, few = " ".join(f"w{k}" for k in range(220)), "some words"
    texts = [varied, varied, varied + " #", "same " * 300, "same " * 300, few, few, "", None, "ABC " * 5, "A%" * 9, " \t\n ", varied.upper()]
    rows = [(k, text, ("en", "de", None)[k % 3], 1) for k, text in enumerate(texts)] + [(0, varied, "de", 1), (None, few, "en", 1), (None, varied, "fr", 1)]
    labels = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 12)] + [(3, None, 1), (99, 1, 1)]

    def failed(doc_id, text):
        text, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        repeat = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows)
        tests = len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search(r"[#$%&*|]", text)), repeat
        return {letter for letter, bad in zip("ABCDE", tests) if bad}

    good, toxic = ({i for i, *value in labels if value[k] == 1} for k in (0, 1))
    expected, shares = {}, defaultdict(int)
    for part in {"en", "de", "fr", ""}:
        docs = [(i, failed(i, text)) for i, text, lang, _ in rows if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, letter in enumerate(order, 1):
                gone, left_after = [d for d in left if letter in d[1]], [d for d in left if letter not in d[1]]
                everywhere = [d for d in docs if letter in d[1]]
                shares[part, letter] += len(gone)
                expected[part, order, step] = [len(left_after), len(gone), len(everywhere) - len(gone), sum(d[1] == {letter} for d in docs), sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)]
                left = left_after
    for (part, order, step), row in expected.items():
        row.append(shares[part, order[step - 1]])
    frame = spark.createDataFrame(rows, "doc_id int, text string, lang string, n int")
    found = audit_filters(frame, spark.createDataFrame(labels, "doc_id int, quality int, toxic int")).collect()
    assert {tuple(row[:3]): list(row[3:]) for row in found} == expected and len(found) == len(expected)
    assert audit_filters(frame.limit(0), frame.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))).count() == 0
