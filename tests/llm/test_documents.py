"""Operators on documents against plain Python on small tables with odd rows."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from escalade.llm import passages
from escalade.llm.decontamination import contaminated_documents
from escalade.llm.language import fit_language_model, identify_languages
from escalade.llm.mixing import mix
from escalade.llm.passages import SuffixAutomaton, remove_repeated_passages
from escalade.llm.scoring import score_documents
from escalade.llm.simhash import block_masks, drop_near_duplicates, near_duplicate_documents, shard_links
from escalade.llm.token_counts import PieceCounter, count_tokens
from pyspark.sql import functions as F

from .rows import documents, sentences

ODD = [None, "", " \t\n", "one", "12 34 !!", "x" * 5000]


def test_mix_meets_targets_and_repeats_itself(spark):
    texts = sentences(1, 300, 10) + ODD
    docs = documents(spark, texts, source={i: ("a", "b", None)[min(2, i // 120)] for i in range(len(texts))})
    rows = mix(docs).collect()
    assert sorted(rows, key=str) == sorted(mix(docs).collect(), key=str) and len(rows) == len(texts)
    total = sum(r["size"] for r in rows)
    for source, weight in (("a", 5), ("b", 2), (None, 1)):
        own = [r for r in rows if r.source == source]
        assert own[0].target == pytest.approx(total * weight / 8)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 10
        assert all(r.taken <= 3 * r["size"] for r in own)


def test_targets_stop_at_three_times_a_source(spark):
    docs = documents(spark, ["w " * 10, "w " * 990], source={0: "a", 1: "b"})
    assert {r.source: r.target for r in mix(docs).collect()} == {"a": 30.0, "b": 970.0}


def test_near_copies_form_one_group(spark):
    base = sentences(2, 3, 400)
    near = base[0] + " more"
    texts = [base[1], base[0], near, base[0], base[2], None, ""]
    found = {r.doc_id: r.component_id for r in near_duplicate_documents(documents(spark, texts)).collect()}
    assert found == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}
    kept = drop_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5] and kept.columns == documents(spark, []).columns


def test_shard_search_joins_what_brute_force_joins():
    import numpy as np

    random = np.random.default_rng(3)
    centres = random.integers(0, 1 << 63, 20, dtype=np.uint64)
    values = np.array([centres[i % 20] ^ np.uint64(sum(1 << int(b) for b in random.choice(64, random.integers(0, 5), False))) for i in range(400)])
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4)

    def groups(pairs):
        top = list(range(400))
        for _ in range(400):
            before = list(top)
            for x, y in pairs:
                top[x] = top[y] = min(top[x], top[y])
            if before == top:
                return top

    assert groups(list(zip(a, b))) == groups(list(zip(*shard_links(values, 4))))
    for rows in (10, 10**7, 10**10):  # every pair within 4 bits agrees under some mask
        masks = block_masks(rows, 4)
        for x, y in list(zip(a, b))[:500]:
            assert any(int(values[x]) & m == int(values[y]) & m for m in masks)


def test_contained_items_match_brute_force(spark):
    items = sentences(5, 20, 30) + ["two words", None, "", "  "]
    filler = sentences(6, 10, 300)
    edited = items[3].split()
    edited[15] = "changed"
    texts = [filler[0] + " " + items[0].upper() + " " + filler[1], filler[2], items[1], "say Two  words now", filler[3] + " " + " ".join(edited), items[2][: len(items[2]) // 2], *ODD]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated_documents(documents(spark, texts), table).collect()}

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if len(shingles(item)) > 1 and len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item))}
    assert found == want | {(3, 20)} and (4, 3) in found


def test_repeated_windows_go_and_the_rest_stays(spark):
    a, b, c = sentences(7, 3, 60)
    texts = [a, b + " " + a, a, c, " ".join(b.split()[:49]), a[:100] + " " + c, *ODD]
    found = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    first: dict[tuple, int] = {}
    for i, text in enumerate(texts):
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
        assert found[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_segments_of_a_common_short_passage_are_dealt_out(spark, monkeypatch):
    # A made-up passage shorter than a window, in different surroundings; some documents also repeat whole windows.
    common, around = sentences(40, 1, 40)[0], sentences(41, 60, 60)
    texts = [f"{a} {common} {b}" for a, b in zip(around[:30], around[30:])]
    texts += [f"new {texts[i][len(around[i]) // 2 :]} words" for i in range(0, 30, 3)]
    whole = {r.doc_id: (r.n_removed, r.text) for r in remove_repeated_passages(documents(spark, texts)).collect()}
    largest, search = [], passages._shard_matches

    def watched(segments, length):
        largest.append(segments.groupBy("key").count().agg(F.max("count")).first()[0] or 0)
        return search(segments, length)

    monkeypatch.setattr(passages, "SHARD_SEGMENTS", 5)
    monkeypatch.setattr(passages, "_shard_matches", watched)
    dealt = {r.doc_id: (r.n_removed, r.text) for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert dealt == whole and largest[0] <= 5
    assert all(dealt[i][0] == 0 for i in range(30)) and all(dealt[i][0] > 50 for i in range(30, 40))


def test_suffix_automaton_finds_exactly_what_was_added():
    import random

    pick = random.Random(8)
    for _ in range(300):
        known = [pick.choices([b"a", b"b", b"c"], k=pick.randint(1, 12)) for _ in range(3)]
        asked, automaton = pick.choices([b"a", b"b", b"c"], k=12), SuffixAutomaton()
        for words in known:
            automaton.add(words)
        runs = {tuple(w[i : i + 4]) for w in known for i in range(len(w) - 3)}
        assert automaton.matches(asked, 4) == [i for i in range(9) if tuple(asked[i : i + 4]) in runs]


def test_languages_are_told_apart(spark):
    # Made-up languages: words over two alphabets.
    texts = sentences(9, 60, 12) + [t.translate(str.maketrans("abcdefghij", "klmnopqrst")) for t in sentences(10, 60, 12)] + ODD
    docs = documents(spark, texts, lang={i: "aa" if i < 60 else "kk" for i in range(100)})
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs).collect()}
    assert all(found[i][0] == ("aa" if i < 60 else "kk") and 0.5 < found[i][1] <= 1 for i in range(120))
    assert [found[i][0] for i in (120, 121, 122, 124)] == ["und"] * 4
    assert fit_language_model(documents(spark, ["text"])).predict("text") == ("und", 0.0)


def test_piece_counts_equal_greedy_matching(spark):
    import random

    pick = random.Random(11)
    for _ in range(500):
        vocabulary = {bytes(pick.choices(b"ab ", k=pick.randint(1, 4))) for _ in range(8)}
        counter = PieceCounter(vocabulary, b"")
        word = rest = bytes(pick.choices(b"ab", k=8))
        pieces = 0
        while rest:
            longest = next((n for n in range(len(rest), 0, -1) if rest[:n] in vocabulary), 0)
            pieces, rest = (pieces + 1, rest[longest:]) if longest else (1, b"")
        if longest:
            assert counter.count(word) == pieces
    counter = PieceCounter([b" ", b"a", b" a", b"aa"])
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(documents(spark, ["a aaa", "a b", None, ""]), counter).collect()}
    assert found == {0: (2, 3), 1: (2, 2), 2: (0, 0), 3: (0, 0)}


def test_model_beats_single_words_on_unseen_text(spark):
    import random

    pick = random.Random(12)
    follow = {w: pick.sample("abcdefgh", 2) for w in "abcdefgh"}

    def chain():
        words = ["a"]
        while len(words) < 80:
            words.append(pick.choice(follow[words[-1]]))
        return " ".join(words)

    texts = [chain() for _ in range(60)] + ODD
    rows = {r.doc_id: r for r in score_documents(documents(spark, texts), F.col("doc_id") < 40).collect()}
    assert len(rows) == len(texts) and all(rows[i].score > rows[i].base_score for i in range(40, 60))
    assert rows[60].n_tokens == 1 and rows[60].train_tokens == 40 * 81
    unseen = rows[63]
    assert (unseen.n_tokens, unseen.n_known) == (2, 1)


def test_scores_use_every_ngram_of_the_training_texts(spark):
    """Against a plain model; n-grams that occur once in a large training set count too."""
    texts = sentences(13, 120, 60) + ["Rare words stand here once", "rare words stand", "once here stand words rare"] + ODD
    trained = {i for i in range(len(texts)) if i < 100 or i == 120}
    split = [(text or "").lower().split() + [None] for text in texts]
    seen = Counter(tuple(split[i][at : at + n]) for i in trained for n in (1, 2, 3) for at in range(len(split[i]) - n + 1))
    total, kinds = (sum(f(n) for gram, n in seen.items() if len(gram) == 1) for f in (int, bool))

    def chance(context, word):
        if not context:
            return (seen[word,] + 0.5) / (total + 0.5 * (kinds + 1))
        lower = chance(context[1:], word)
        if not (times := seen[context]):
            return lower
        left = 0.8 * times**-0.25
        return (1 - left) * seen[(*context, word)] / times + left * lower

    rows = {r.doc_id: r for r in score_documents(documents(spark, texts), F.col("doc_id").isin(*trained)).collect()}
    for i, words in enumerate(split):
        assert rows[i].score == pytest.approx(sum(math.log10(chance(tuple(words[max(0, at - 2) : at]), w)) for at, w in enumerate(words)))
        assert rows[i].base_score == pytest.approx(sum(math.log10(chance((), w)) for w in words))
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(seen[w,] > 0 for w in words), total)
    assert rows[121].score > rows[121].base_score + 3
