"""Corpus operations against brute force, exact round trips or held-out accuracy, on rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import assert_same_rows, data_dir
from tidemill.llm import edits, embedding_dedup, exact_dedup, jobs, language_id, line_dedup, masked_lm, mixing, passages, pieces, simhash, toxicity
from tidemill.llm.components import connected

WORDS = [a + b for a in "ba ce di fo gu ha ke li mo nu".split() for b in "r st lin ta vo x".split()]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """(doc_id, text, source): copies, near copies, shared passages, nulls, blanks, a repeated row and a very long text."""
    rng = random.Random(5)
    base = [prose(rng, rng.randint(60, 200)) for _ in range(40)]
    passage = prose(rng, 70)
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(base)]
    rows += [(100 + i, base[0], "s0") for i in range(15)] + [(120, base[1].replace(" ", " \t\n", 5), None)]
    rows += [(130 + i, f"{prose(rng, 20)} {passage} {prose(rng, 20 + i)}", "s1") for i in range(12)]
    rows += [(150, None, "s1"), (151, "", "s2"), (152, " \n ", None), (153, "one two", "s2"), (154, prose(rng, 30_000), "s2")]
    return rows + [rows[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns whose names clash with those the operations use."""
    df = spark.createDataFrame(texts, "doc_id long, text string, source string")
    return df.withColumns({"size": F.lit(1), "row_key": F.lit("x"), "order": F.lit(2), "n_removed": F.lit("y"), "score": F.lit(None).cast("int")})


def linked(ids: list, pairs: list[tuple]) -> dict:
    """The smallest id reachable from each id."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(200, 200 + i) for i in range(30)] + [(5, 5), (None, 3)]
    got = {r["node"]: r["component"] for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {200 + i: 200 for i in range(30)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_groups_match_sql(spark, folder):
    assert_same_rows(jobs.exact_copies(spark, data_dir(folder)), data_dir(folder), exact_dedup.EXACT_GROUPS_SQL)


def test_exact_groups_split_hot_groups(docs, monkeypatch, texts):
    monkeypatch.setattr(exact_dedup, "HOT_ROWS", 2)
    got = {r["doc_id"]: r for r in exact_dedup.exact_groups(docs).collect()}
    assert got[110]["keep_id"] == 0 and got[110]["group_size"] == 16
    assert got[1]["keep_id"] == 120 and not got[1]["kept"]                      # more white space, so more code points
    assert {got[i]["keep_id"] for i in (150, 151, 152)} == {152}


@pytest.mark.parametrize("hot_rows", [1000, 2])
def test_texts_under_one_hash_stay_apart(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(exact_dedup, "HOT_ROWS", hot_rows)
    monkeypatch.setattr(exact_dedup, "digest", lambda content: F.left(content, F.lit(1)))
    rows = [(i, f"{'ab'[i % 2]} same start of a text {i % 3}") for i in range(24)] + [(30, "c alone"), (31, None), (32, " ")]
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in
           exact_dedup.exact_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: (i % 6, 4, i < 6) for i in range(24)} | {30: (30, 1, True), 31: (32, 2, False), 32: (32, 2, True)}


def test_callers_columns_pass_through_unchanged(spark):
    rng = random.Random(9)
    names = "of until rounds copy copies size toxic _cut _row row row_key lines place finish n".split()
    docs = spark.createDataFrame([(i, prose(rng, 30), "ab"[i % 2]) for i in range(12)], "doc_id long, text string, source string")
    docs = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in names})
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    for operation in (mixing.mixed, simhash.without_near_copies, line_dedup.without_repeated_lines, mixing.mixture,
                      lambda d: toxicity.without_toxic(d, toxicity.learn(toxicity.sampled_labels(d, labels)))):
        result = operation(docs)
        kept = [c for c in names if operation is not mixing.mixture or c not in mixing.FACTS]
        rows = result.collect()
        assert rows and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in kept)


def test_near_groups_match_brute_force(docs, texts):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        votes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))

    prints = {i: fingerprint(t) for i, t, _ in texts}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = linked(list(prints), pairs)
    rows = simhash.near_groups(docs).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert sorted(r["doc_id"] for r in simhash.without_near_copies(docs).collect()) == sorted(set(want.values()))


def test_unlike_texts_with_missing_or_shared_ids_stay(spark):
    rng = random.Random(4)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (8, d), (None, c)]
    got = simhash.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(None, a), (None, b), (7, c), (7, d)], key=repr)


@pytest.mark.parametrize("bits", [1, 3, 6])
def test_tree_search_finds_all_near_prints(bits):
    rng = np.random.default_rng(bits)
    prints = rng.integers(0, 1 << 12, 900, dtype=np.uint64)
    shard = np.sort(rng.integers(0, 5, 900))
    found = {(a, b) for q, o in simhash.near_pairs(prints, shard, bits, np.arange(900)) for a, b in zip(q.tolist(), o.tolist())}
    near = (np.bitwise_count(prints[:, None] ^ prints) <= bits) & (shard[:, None] == shard) & ~np.eye(900, dtype=bool)
    assert found == set(zip(*map(np.ndarray.tolist, np.nonzero(near))))


@pytest.mark.parametrize("hot_rows", [2000, 2])
def test_repeats_match_brute_force(docs, texts, monkeypatch, hot_rows):
    monkeypatch.setattr(passages, "HOT_ROWS", hot_rows)
    words = {i: (t or "").encode().split() for i, t, _ in texts}
    first: dict = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    want = {}
    for i, w in words.items():
        cut = {k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(50)}
        want[i] = (len(w), len(cut), b" ".join(x for k, x in enumerate(w) if k not in cut).decode())
    rows = passages.without_repeats(docs).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in rows} == want


def test_groups_along_a_chain_keep_size_estimates_small(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected(chain)
    assert found.groupBy("component").count().collect() == [(0, 301)]
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 300


def test_repeated_lines_leave_first_occurrences(spark):
    line = "the quick brown fox jumps over the lazy dog near the old river bank while twelve small birds watch from a tall green tree"
    rows = [(2, f"{line}\nonly here are these seven words\n\nok", "a"), (1, f"first words of this one are new\n{line.upper()}", "b"),
            (3, f"ok\n{line.replace('fox', 'fax')}\nand something else entirely in this line", None), (4, None, "a"), (None, line, "a"), (5, "", "a")]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in
           line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_removed string")).collect()}
    assert got == {1: (rows[1][1], 0), 2: ("only here are these seven words\n\nok", 1), 3: ("and something else entirely in this line", 2),
                   4: (None, 0), None: ("", 1), 5: ("", 0)}


def test_lines_with_changed_words_and_short_lines_are_found(spark):
    rng = random.Random(8)
    lines = [prose(rng, rng.randint(12, 40)) for _ in range(80)]
    changed = [line.split() for line in lines]
    for words in changed:
        words[rng.randrange(len(words))] = "zu"
    short = ["read more", "日本語の短い行", "a", "subscribe"]
    rows = [(1, "\n".join(lines + short)), (2, "\n".join(map(" ".join, changed))), (3, "\n".join(["Read  more", "日本語の短い行", "A", "", "subscribed"]))]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == (rows[0][1], 0) and got[3] == ("", 4)
    assert got[2][1] >= 78


def test_line_comparison_matches_brute_force():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    # made-up lines, each with an edited copy
    rng, lines = random.Random(4), []
    for size in (1, 2, 5, 9, 40, 63, 64, 65, 128, 130, 200) * 8:
        line = rng.choices("abcé日\U0001f600 ", k=size)
        lines.append("".join(line))
        for _ in range(rng.randint(0, size // 4)):
            i = rng.randrange(len(line) + 1)
            line[i:i + rng.randint(0, 1)] = rng.choice(["", "x", "日"])
        lines.append("".join(line) or "x")
    a = list(range(len(lines)))
    b = [i ^ 1 for i in a[::2]] + rng.choices(a, k=len(a) // 2)
    a = a[::2] + a[1::2]
    want = [distance(lines[i], lines[j]) <= int(max(len(lines[i]), len(lines[j])) * (1 - 0.8) + 1e-9) for i, j in zip(a, b)]
    assert edits.Lines(pa.array(lines)).alike(np.array(a), np.array(b), 0.8).tolist() == want
    points = [list(map(ord, line)) for line in lines]
    assert [edits.within(points[i], points[j], int(max(len(lines[i]), len(lines[j])) * (1 - 0.8) + 1e-9)) for i, j in zip(a, b)] == want


def test_one_common_phrase_makes_no_candidates():
    # made-up lines that have only their opening phrase in common
    rng = random.Random(5)
    lines = ["as was said here before, " + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=180)) for _ in range(400)]
    keys = line_dedup.line_keys(pa.array(lines))[1]
    assert len(np.unique(keys)) == len(keys)


def test_lines_of_one_key_join_up_as_if_all_pairs_were_compared(spark):
    # made-up lines: edited copies of a few, and others that only share the key
    rng, lines = random.Random(6), []
    for base in [prose(rng, n) for n in (3, 6, 9, 12, 20, 40)]:
        for _ in range(25):
            line = list(base)
            for _ in range(rng.randint(0, len(line) // 5)):
                line[rng.randrange(len(line))] = rng.choice("xyz")
            lines.append("".join(line))
    lines += [prose(rng, rng.randint(2, 8)) for _ in range(150)]
    rng.shuffle(lines)
    n = len(lines)
    a, b = np.triu_indices(n, 1)
    alike = edits.Lines(pa.array(lines)).alike(a, b, 0.8)
    want = linked(list(range(n)), list(zip(a[alike].tolist(), b[alike].tolist())))
    rows = spark.createDataFrame([(7, i, line) for i, line in enumerate(lines)], "key long, group long, text string")
    links = [tuple(r) for r in line_dedup._joined(rows, 0.8).collect()]
    assert linked(list(range(n)), links) == want
    assert len(links) == n - len(set(want.values())) < alike.sum()


def test_embedding_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 40)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * rng.choice([0.02, 0.1, 0.5])).tolist() for i in range(400)]
    rows = [(i, v, i % 3 if i % 50 else None) for i, v in enumerate(vectors)] + [(500 + i, vectors[7], 1) for i in range(20)]
    rows += [(600, None, 1), (601, [0.0] * 16, 1), (602, [float("nan")] * 16, 1), (603, [None] * 16, 1), (604, [], 1), (605, [1.0, 2.0], 1), (606, [2.0, 4.0], 1)]
    good = [(i, np.array(v), lab) for i, v, lab in rows if lab is not None and i not in (600, 601, 602, 603, 604)]
    pairs = [(a, b) for a, x, k in good for b, y, m in good if a < b and k == m and len(x) == len(y)
             and x @ y / np.sqrt(x @ x) / np.sqrt(y @ y) >= 0.98]
    want, n = linked([r[0] for r in rows], pairs), {r[0]: 0 for r in rows}
    for pair in pairs:
        for i in pair:
            n[i] += 1
    got = embedding_dedup.linked(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in got} == {i: (n[i], want[i], want[i] == i) for i in n}


def test_mixture_meets_targets(docs, texts):
    rows = mixing.mixture(docs).collect()
    assert len(rows) == len(texts)
    for source in {t[2] for t in texts}:
        of = [r for r in rows if r["source"] == source]
        taken = sum(r["size"] * r["copies"] for r in of)
        assert of[0]["source_size"] == sum(r["size"] for r in of)
        assert all(0 <= r["copies"] <= 3 for r in of)
        assert abs(taken - of[0]["target"]) <= 2 * max(r["size"] for r in of)
    key = lambda rs: sorted((r["doc_id"], r["copies"]) for r in rs)
    assert key(rows) == key(mixing.mixture(docs.repartition(7)).collect())
    assert mixing.mixed(docs).count() == sum(r["copies"] for r in rows)


def test_targets_stop_at_three_times_the_size():
    targets = mixing.source_targets([10, 1000, 500, 0, 90])
    assert targets[0] == 30 and targets[3] == 0 and sum(targets) == pytest.approx(1600)
    assert targets[1] / targets[2] == pytest.approx(2)


def test_pieces_round_trip(spark, docs, texts):
    table = pieces.piece_table()
    odd = ["", " ", "  a  b ", "tab\tline\n", "▁ literal", "日本語 \U0001f600 \x00", "x" * 5000, None]
    df = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(900 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    coded = pieces.encoded(df.withColumn("pieces", F.lit("clash")), table)
    assert coded.columns == ["doc_id", "pieces"]
    got = {r["doc_id"]: r["text"] for r in pieces.decoded(coded, table).collect()}
    assert got == {r["doc_id"]: r["text"] for r in df.collect()}
    assert max(r["n"] for r in coded.select(F.array_size("pieces").alias("n")).where("doc_id = 901").collect()) == 2


def test_common_words_are_encoded_as_the_tokenizer_does():
    import pyarrow as pa
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = "This is a test of the system, and all of these words are very common."
    assert pieces.piece_table().encode(pa.array([text])).to_pylist() == [model.encode(text)]


def test_toxicity_weighs_clauses():
    grammar = toxicity.Grammar({})
    plain, aimed, denied, quoted = map(grammar.score, ("what an idiot", "you idiot", "he is not an idiot", "she said he was an idiot"))
    assert denied < 0.5 and quoted < 0.5 < plain < aimed
    assert grammar.score("I will kill you") > 0.5 > grammar.score("I will kill the lights")
    assert min(map(grammar.score, ("I'll kill you", "I\u2019ll kill you", "I am going to kill you"))) > 0.5   # made up for the test
    assert grammar.score("") == grammar.score("a kind word") == 0


def test_insults_are_learned_from_labels(spark):
    rng = random.Random(1)                                                     # "zorgl" is an invented insult
    rows = [(f"{prose(rng, 40)} zorgl{rng.choice('abc')} {prose(rng, 5)}", 1) for _ in range(60)] + [(prose(rng, 50), 0) for _ in range(300)]
    grammar = toxicity.learn(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    docs = spark.createDataFrame([(1, "mo ZORGLd ta"), (2, prose(rng, 500)), (3, None)], "doc_id long, text string")
    assert {r["doc_id"]: r["score"] >= 0.5 for r in toxicity.toxicity(docs, grammar).collect()} == {1: True, 2: False, 3: False}
    assert sorted(r["doc_id"] for r in toxicity.without_toxic(docs, grammar).collect()) == [2, 3]


@pytest.mark.parametrize("job,truth,least", [(jobs.document_languages, "lang", 0.97), (jobs.toxic_documents, "toxic", 0.95)])
def test_held_out_accuracy(spark, job, truth, least):
    folder = data_dir("sf0.1")
    known = spark.read.parquet(f"{folder}/{'documents' if truth == 'lang' else 'labels'}.parquet").select("doc_id", truth)
    guess = {"lang": "lang_pred", "toxic": "predicted"}[truth]
    right = job(spark, folder).where("held_out").join(known, "doc_id").agg(F.avg((F.col(truth) == F.col(guess)).cast("int"))).first()[0]
    assert right >= least


def test_language_of_texts_without_letters(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "le chat et le chien", "fr"), (4, None, "fr"), (5, "12 !?", "en"), (6, "½ ² ٣", "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(df, language_id.fit(df)).collect()}
    assert got == {1: "en", 2: "de", 3: "fr", 4: "und", 5: "und", 6: "und"}
    assert language_id.fit(df.where("doc_id > 3 and text is null")) is None


def test_languages_are_learned_from_about_600_texts_each(spark, monkeypatch):
    monkeypatch.setattr(language_id, "LanguageModel", lambda x, langs: len(langs))
    rng = random.Random(6)
    df = spark.createDataFrame([(prose(rng, 8), "en") for _ in range(1200)], "text string, lang string")
    assert 1000 < language_id.fit(df) < 1400                                   # a whole text and a piece of each


def test_masked_model_prefers_word_order(spark):
    rng = random.Random(2)
    text = lambda n: " ".join(w for _ in range(n) for w in rng.choice((("ba", "ce", "di"), ("fo", "gu", "ha"), ("ke", "li", "mo"))))
    docs = spark.createDataFrame([(i, text(40)) for i in range(600)] + [(998, None), (999, " ")], "doc_id long, text string")
    model = masked_lm.fit(docs)
    held_out = text(50)
    mixed = held_out.split()
    rng.shuffle(mixed)
    got = {r["doc_id"]: r for r in masked_lm.pseudo_likelihood(spark.createDataFrame(
        [(1, held_out), (2, " ".join(mixed)), (3, None)], "doc_id long, text string"), model).collect()}
    assert got[1]["per_word"] > got[2]["per_word"] + 0.5
    assert tuple(got[3]) == (3, 0, 0.0, None)


def test_every_word_is_learned_from_once():
    starts = np.array([0, 5, 5, 6, 17])
    hidden = np.concatenate([masked_lm.hidden_words(starts, turn) for turn in range(masked_lm.ROUNDS)])
    assert sorted(hidden.tolist()) == list(range(17))


def test_masked_model_gives_all_words_a_chance_of_one_in_total():
    rng = np.random.default_rng(3)
    slots, counts = np.arange(0, 900, 3), rng.integers(1, 500, 300)
    model = masked_lm.MaskedModel(slots, counts)
    model.weights += rng.normal(0, 0.3, model.weights.shape).astype(np.float32)
    known = np.r_[slots, 1]                                                     # slot 1 stands for all words never seen
    alone = model.score(known, np.arange(len(known) + 1))
    assert np.exp(alone).sum() == pytest.approx(1, abs=1e-4)


def test_masked_model_knows_where_rare_words_belong(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.1"), "documents.parquet")).select("doc_id", "text")
    model = masked_lm.fit(docs)
    common = {"the", "of", "and", "to", "a", "in", "is", "for"}
    rng, rows = random.Random(1), []
    for doc_id, text in docs.where("doc_id % 40 = 1 AND length(text) > 500").collect():
        words = text.split()
        rare = [i for i, w in enumerate(words) if w.lower() not in common and len(w) > 4]
        moved = words[:]
        for i, j in zip(rare, rng.sample(rare, len(rare))):
            moved[i] = words[j]
        rows += [(2 * doc_id, " ".join(words)), (2 * doc_id + 1, " ".join(moved))]
    got = {r["doc_id"]: r["log_likelihood"] for r in
           masked_lm.pseudo_likelihood(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert np.mean([got[i] > got[i + 1] for i in got if i % 2 == 0]) > 0.8


def test_equal_rows_get_equal_masked_scores(spark):
    docs = spark.createDataFrame([(1, "ba ce di"), (1, "ba ce di"), (None, "ba ce di"), (2, "ba " * 50_000)], "doc_id long, text string")
    got = masked_lm.own_likelihood(docs.withColumn("slots", F.lit("clash"))).collect()
    assert sorted(r["n_words"] for r in got) == [3, 3, 3, 50_000]
    assert len({r["log_likelihood"] for r in got if r["n_words"] == 3}) == 1


@pytest.mark.parametrize("operation", [
    exact_dedup.exact_groups, simhash.near_groups, simhash.without_near_copies, passages.without_repeats, line_dedup.without_repeated_lines,
    mixing.mixture, mixing.mixed, lambda d: masked_lm.pseudo_likelihood(d, masked_lm.fit(d)), lambda d: language_id.identify(d, language_id.fit(d)),
    lambda d: toxicity.toxicity(d, toxicity.learn(d)), lambda d: embedding_dedup.linked(d), lambda d: pieces.encoded(d, pieces.piece_table()),
], ids="exact near one_of_near passages lines mixture mixed masked language toxicity embeddings pieces".split())
def test_empty_tables_give_empty_results(spark, operation):
    empty = spark.createDataFrame([], "doc_id long, text string, source string, lang string, toxic int, vec_id long, embedding array<float>, label int")
    assert operation(empty).collect() == []


def test_pipeline_stages_take_effect(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema.simpleString() == docs.schema.simpleString(), name
    result = corpus_pipeline.run(spark, folder)
    assert result.where("pieces is null").isEmpty()
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
