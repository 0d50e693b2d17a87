"""Operations over documents, on small tables that each test makes up."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from farelane.llm import benchmark_leaks, byte_bpe, exact_copies, language_id, near_copies, size_shards, token_files
from farelane.llm.work_tables import new_path

#: Texts made up for the tests: empty, blank, gaps, runs, several scripts, one very long.
ODD_TEXTS = [
    None, "", " ", "  \n ", "a  b", " \n x", "aaaaaaa aaa  \n\n  b   ", "it's  's x　 y", "日本語 \U0001f600 é\x1c z",
    "one two three four", "ONE two Three four", "<|endoftext|> 12,5 km", "word " * 3000, "x" * 4000,
]
SCHEMA = "doc_id long, text string, _hash string, rule string"


def table(spark, texts, first=0):
    """Rows with extra columns whose names the operations use themselves."""
    return spark.createDataFrame([(first + k, t, "h", "r") for k, t in enumerate(texts)], SCHEMA)


def words(seed: int, n: int) -> list[str]:
    luck = random.Random(seed)
    return ["".join(luck.choices("abcdefgh", k=luck.randint(2, 7))) for _ in range(n)]


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_ids_equal_those_of_the_libraries(spark):
    import tiktoken
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.read_ranks(os.path.join(folder, byte_bpe.RANK_FILE))
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = table(spark, ODD_TEXTS)
    for row in byte_bpe.encode_documents(docs).collect():
        assert row.tokens == plain.encode_ordinary(ODD_TEXTS[row.doc_id] or "")
    back = byte_bpe.decode_documents(byte_bpe.encode_documents(docs)).collect()
    assert {r.doc_id: r.text for r in back} == {k: t or "" for k, t in enumerate(ODD_TEXTS)}
    for row in byte_bpe.round_trip(docs).collect():
        assert row.decoded_sha256 == hashlib.sha256((ODD_TEXTS[row.doc_id] or "").encode()).hexdigest()

    tokenizer = Tokenizer.from_file(os.path.join(folder, token_files.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    path = new_path(spark, "tokens")
    token_files.write_token_files(docs, path)
    found = {r.doc_id: r for r in token_files.token_positions(token_files.read_token_files(spark, path)).collect()}
    start = 0
    for k, text in enumerate(ODD_TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_OF_DOCUMENT]
        crc = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        assert (found[k].start, found[k].n_tokens, found[k].ids_crc32) == (start, len(ids), crc)
        start += len(ids)


def test_readers_skip_rows_without_the_wanted_document(spark):
    path = new_path(spark, "tokens")
    token_files.write_token_files(spark.range(0, 90_000, 2).selectExpr("id AS doc_id", "'a' AS text").coalesce(1), path)

    def rows_read(doc_id: int, expected: int) -> int:
        found = token_files.read_token_files(spark, path).filter(F.col("doc_id") == doc_id)
        assert len(found.collect()) == expected
        return found._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()

    assert 0 < rows_read(40_000, 1) <= 20_000
    # Odd ids lie between those of the file, so only the Bloom filter can tell that they are missing.
    assert sum(rows_read(k, 0) == 0 for k in range(20_001, 60_000, 8_000)) >= 4


def test_exact_copies(spark):
    docs = table(spark, ["same", "other", "same", None, "", "same "]).unionByName(table(spark, ["other"], first=1))
    found = exact_copies.copy_groups(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == [
        (0, 2, 2), (1, 1, 2), (1, 1, 2), (2, 2, 2), (3, 4, 2), (4, 4, 2), (5, 5, 1),
    ]
    assert sum(r.kept for r in found) == 4
    left = exact_copies.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 4, 5]


def test_texts_without_likeness_are_not_hashed_whole(spark, monkeypatch):
    monkeypatch.setattr(exact_copies.F, "sha2", lambda *_: F.raise_error(F.lit("hashed")).cast("string"))
    assert len(exact_copies.without_copies(table(spark, ["a", "bb", "cc", None])).collect()) == 4


@pytest.mark.parametrize("few", [True, False])
def test_copies_among_many_alike_texts(spark, monkeypatch, few):
    """The same groups as by comparing texts, also where likeness is too common to be listed everywhere."""
    if not few:
        monkeypatch.setattr(exact_copies, "BROADCAST_ROWS", 0)
    luck, start = random.Random(5), "the same start " * 20
    texts = [start + luck.choice("abc") * luck.randint(0, 3) for _ in range(80)] + [None, ""] + [f"unique {k}" * k for k in range(40)]
    groups = {t: [k for k, own in enumerate(texts) if (own or "") == t] for t in {t or "" for t in texts}}
    docs = table(spark, texts)
    for row in exact_copies.copy_groups(docs).collect():
        own = groups[texts[row.doc_id] or ""]
        assert (row.keep_id, row.group_size, row.kept) == (max(own), len(own), row.doc_id == max(own))
    names = ["doc_id", "text", "_bytes", "_prefix", "_alike", "_whole", "_row"]
    odd = docs.select("doc_id", "text", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names[2:]])
    left = exact_copies.without_copies(odd)
    assert left.columns == names
    assert sorted(map(tuple, left.collect())) == sorted(
        (k, texts[k], *[f"{n}{k}" for n in names[2:]]) for k in (max(own) for own in groups.values())
    )


def test_unique_texts_stay_unhashed_among_many_alike(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "BROADCAST_ROWS", 0)
    rows = table(spark, ["aa", "aa", "bb", "ccc", "dddd"]).select(F.octet_length("text").alias("_bytes"), F.xxhash64("text").alias("_prefix"), "text")
    assert sorted((r.text, r._alike) for r in exact_copies._marked(rows).collect()) == [
        ("aa", True), ("aa", True), ("bb", False), ("ccc", False), ("dddd", False),
    ]


def near_truth(texts: list[str | None]) -> list[int]:
    """Components by comparing every pair."""
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[k : k + 5]) for k in range(max(len(own) - 4, 1))} if own else set())
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    return component


def test_near_copies_match_brute_force(spark):
    luck, texts = random.Random(3), [None, "", "a b", "A b", "c d e"]
    for seed in range(12):
        base = words(seed, 120)
        for _ in range(7):
            own = list(base)
            for k in luck.sample(range(len(own)), luck.randint(0, 6)):
                own[k] = "changed" + str(luck.random())
            texts.append(" ".join(own))
    found = near_copies.near_copy_groups(table(spark, texts)).collect()
    assert [r.component_id for r in sorted(found)] == near_truth(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_long_posting_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 3)
    base = words(5, 200)
    texts = [" ".join([*base[:k], f"new{k}", *base[k + 1 :]]) for k in range(0, 200, 9)]
    # Texts that have half of theirs in common with the group are in its lists, but not similar enough.
    texts += [" ".join([*base[:110], *words(100 + k, 90)]) for k in range(8)] + [" ".join([*base[:110], *words(100, 89), "end"])]
    found = near_copies.near_copy_groups(table(spark, texts)).collect()
    assert [r.component_id for r in sorted(found)] == near_truth(texts)


def test_strangers_in_a_long_list_meet_every_text_once(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 10)
    copies = []
    for members in (200, 800):
        roots = [0] * members + [1, 1, 2, 3]
        rows = spark.createDataFrame([(7, len(roots), k, root) for k, root in enumerate(roots)], "list long, size long, node long, root long")
        cells = {}
        dealt = near_copies._dealt_across(rows, near_copies._mixed_lists(rows)).collect()
        for row in dealt:
            cells.setdefault((row._i, row._j), []).append(row)
        met = [
            frozenset((a.node, b.node))
            for (i, j), own in cells.items() for a in own for b in own
            if a.node < b.node and a.root != b.root and (i == j or a._own != b._own)
        ]
        assert len(met) == len(set(met)) == 4 * members + 5
        copies.append(len(dealt))
        # The first round is bounded as well.
        assert near_copies._dealt_at_random(rows).count() == near_copies.DEALS * len(roots)
    assert copies[1] < 4.5 * copies[0]


def test_leaks_with_other_numbers_and_names(spark):
    question = "A train leaves Berlin at 7 and travels 120 km to reach Prague before 9 so how fast is it going on average"
    item = spark.createDataFrame([(9, question), (10, ""), (11, None)], "item_id long, text string")
    filler = " ".join(words(1, 80))
    other = question.replace("120 km", "340 miles").replace("Berlin", "Madrid").replace("7", "5")
    half = " ".join(question.split()[:10])
    docs = table(spark, [f"{filler} {question} {filler}", f"{filler}. {other}", filler, half, None, ""])
    found = benchmark_leaks.find_leaks(docs, item).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 9), (1, 9)]
    assert sorted(r.doc_id for r in benchmark_leaks.without_leaks(docs, item).collect()) == [2, 3, 4, 5]


def test_leak_beside_the_same_question_with_other_values(spark):
    question = "A shop sells 12 pens for 30 coins so how many coins do 48 pens cost there"  # made up for the test
    item = spark.createDataFrame([(1, question)], "item_id long, text string")
    others = [question.replace("12", str(n)).replace("30", str(n + 5)).replace("48", str(3 * n)) for n in (14, 17, 21)]
    mixed = question.replace("12", "7").replace("30", "7").replace("48", "7")
    docs = table(spark, [" ".join([*others, question]), "\n".join(others), " ".join(words(2, 60)), mixed])
    assert sorted(r.doc_id for r in benchmark_leaks.find_leaks(docs, item).collect()) == [0, 1, 3]
    assert [r.doc_id for r in benchmark_leaks.without_leaks(docs, item).collect()] == [2]


def leaked(questions: list[str], texts: list[str]) -> set[tuple[int, int]]:
    return {(t, q) for t, q, _ in benchmark_leaks.LeakFinder(questions).find(pa.array(texts))}


def test_leaks_with_names_at_sentence_starts_and_attached_units():
    # Questions and texts are made up for the test.
    apples = "Tom has 5 apples. Tom eats 2. How many apples does Tom have?"
    road = "A van drives 120km with 5kg of sand and then 30km without it"
    friends = "Did Anna meet Boris before Clara met Dora in Paris or after that"
    texts = [
        apples.replace("Tom", "Ann"), "Look: " + apples.replace("Tom", "Ann").replace("5", "7"), apples.lower(), apples.upper(),
        road.replace("120km", "80 miles").replace("30km", "20 miles"), "so " + friends.lower(), "Tom has many apples. Ann eats 2. How are you?",
    ]
    assert leaked([apples, road, friends], texts) == {(0, 0), (1, 0), (2, 0), (3, 0), (4, 1), (5, 2)}


def test_leak_of_a_short_question_under_a_heading():
    # Made up for the test.
    texts = ["Question 5\nWho wrote War and Peace?", "Quiz\nWho wrote Emma and Persuasion?", "Tolstoy wrote War and Peace"]
    assert leaked(["Who wrote War and Peace?"], texts) == {(0, 0)}


def test_short_questions_need_their_own_values():
    # Made up for the test.
    questions = ["Who wrote Hamlet?", "What is 5 + 7?", "How far is 12 km in miles?"]
    texts = [
        "He asked who wrote Python in his talk", "he asked: who wrote Hamlet", "WHO WROTE HAMLET?", "What is 6 + 7? What is 5 + 7!",
        "What is 6 + 9?", "How far is 15 km in miles?", "So how far is 12 km in miles?", "Who wrote Hamlet's\nsources",
    ]
    # The last question has five other words, so its template is enough.
    assert leaked(questions, texts) == {(1, 0), (2, 0), (3, 1), (5, 2), (6, 2)}


def test_languages_of_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    found = language_id.document_languages(spark, sf_mid).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    assert found.filter("NOT accepted").count() == 0
    models = language_id.train_models(docs)
    odd = language_id.predict_languages(table(spark, [None, "", "12 \u2764\ufe0f 5 \U0001f600", "Это текст"]), models)
    assert [(r._language.lang == "und", r._language.accepted) for r in odd.orderBy("doc_id").collect()] == [
        (True, False), (True, False), (True, False), (False, False),
    ]


def test_a_language_column_of_the_table_stays(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").withColumn("_language", F.lit("own")).withColumn("language", F.lit("mine"))
    known = language_id.with_known_language(docs)
    assert known.columns == docs.columns
    assert known.select("_language", "language").distinct().collect() == [("own", "mine")]


def test_shuffled_texts_are_rejected_and_rare_languages_learned(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text", "lang")
    # Made up for the test: four languages with one labelled document each.
    rare = {"r0": "абвг деж " * 9, "r1": "αβγδ εζη " * 9, "r2": "אבגד הוז " * 9, "r3": "ԱԲԳԴ ԵԶԷ " * 9}
    labelled = docs.unionByName(spark.createDataFrame([(k - 9, t, name) for k, (name, t) in enumerate(rare.items())], docs.schema))
    models = language_id.train_models(labelled)
    assert set(rare) <= set(models.languages)
    assert models.predict(list(rare.values())).lang.tolist() == list(rare)
    luck = random.Random(4)
    texts = [r.text for r in docs.filter("length(text) > 200").orderBy("doc_id").limit(300).collect()]
    assert models.predict(texts).accepted.all()
    assert models.predict(["".join(luck.sample(t, len(t))) for t in texts]).accepted.mean() < 0.02


def test_shards_are_even_and_gapless(spark):
    texts = [None, "", *("copy of one text" * 20 for _ in range(200)), *(" ".join(words(k, k % 90)) for k in range(400))]
    found = size_shards.assign_shards(table(spark, texts), 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(texts) and len(sizes) == 8
    assert sizes.max() - sizes.min() <= 2 * found["size"].max()
    for _, own in found.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))


@pytest.mark.parametrize("range_rows", [3, 40, 10**6])
def test_shards_equal_one_sorted_list(spark, range_rows):
    texts = [None, "", "x" * 9000, *["copy of one text"] * 150, *(" ".join(words(k, k % 30)) for k in range(150))]
    # Repeated ids and null ones, too.
    rows = [(None if k % 50 == 7 else k // 2, t, "h", "r") for k, t in enumerate(texts)]
    found = size_shards.assign_shards(spark.createDataFrame(rows, SCHEMA), 7, range_rows=range_rows).collect()

    def signed(text: str) -> int:
        digest = xxhash.xxh64_intdigest(text.encode(), 42)
        return digest - (1 << 64) if digest >> 63 else digest

    ordered = sorted((signed(t or ""), -1 if i is None else i, len(t or "") + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    total, before, slots, expected = sum(r[2] for r in ordered), 0, Counter(), []
    for _, doc_id, size, crc in ordered:
        shard = min(int((before + size / 2) * 7 / total), 6)
        expected.append((doc_id, size, crc, shard, slots[shard]))
        before += size
        slots[shard] += 1
    assert sorted((-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in found) == sorted(expected)


def test_empty_tables(spark, empty):
    item = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert byte_bpe.round_trip(empty).count() == 0
    assert exact_copies.copy_groups(empty).count() == exact_copies.without_copies(empty).count() == 0
    assert near_copies.near_copy_groups(empty).count() == 0
    assert benchmark_leaks.find_leaks(empty, item).count() == 0
    assert size_shards.assign_shards(empty, 3).count() == 0
    path = new_path(spark, "tokens")
    token_files.write_token_files(empty, path)
    assert token_files.token_positions(token_files.read_token_files(spark, path)).count() == 0
    assert language_id.with_known_language(empty).count() == 0
    with pytest.raises(ValueError):
        language_id.train_models(empty.withColumn("lang", F.lit("en")))


def test_a_worker_keeps_the_tokenizer_for_its_next_task():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    assert token_files._piece_encoder(path) is token_files._piece_encoder(path)
