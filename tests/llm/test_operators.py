"""The corpus operators against brute force, round trips and planted cases. All texts are made up."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_passages
from cryoledger.llm import queries, running_text
from cryoledger.llm.benchmark_overlap import find_overlap, words_hit
from cryoledger.llm.exact_copies import exact_copies
from cryoledger.llm.language_id import fit_languages, identify_language
from cryoledger.llm.mixing import bit_chances, fit_weights
from cryoledger.llm.near_copies import fingerprint, golay_keys, near_copy_groups
from cryoledger.llm.page_text import main_text, page_blocks
from cryoledger.llm.pieces import decode, encode, load_pieces
from cryoledger.llm.privacy import as_text, find_personal_data, generalised
from cryoledger.llm.repeated_passages import remove_repeated
from cryoledger.llm.running_text import fit_running, word_codes
from cryoledger.llm.slot_counts import PACKED, add_up, packed
from cryoledger.llm.text_arrays import hashes

SCHEMA = "doc_id long, text string, extra string"


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    syllables = ["tha", "ner", "io", "ves", "qu", "ma", "lé", "ß", "🙂", "do"]
    words = ["".join(rng.choice(syllables, rng.integers(1, 5))) for _ in range(300)]
    plain = [" ".join(rng.choice(words, n)) + "." for n in rng.integers(1, 300, 40)]
    odd = [None, "", " ", "\n\t", "a", "▁ ▁x  y", "x" * 5000, "same " * 900, "A B\r\nC"]
    return [*plain, *odd, plain[3], plain[3], None, plain[5] + " more", plain[7][:80] + plain[8], plain[8][-400:] + plain[9]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("bits", [64, 2])
def test_exact_copies_match_grouping_by_text(docs, texts, bits):
    found = {r.doc_id: r for r in exact_copies(docs, fingerprint_bits=bits).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))


def test_golay_keys_meet_for_all_words_within_four_bits():
    rng = np.random.default_rng(2)
    for word in rng.integers(0, 1 << 63, 300, dtype=np.uint64):
        other = word
        for bit in rng.choice(64, 4, replace=False):
            other ^= np.uint64(1) << np.uint64(bit)
        keys, owners = golay_keys(np.array([word, other]))
        assert set(keys[owners == 0]) & set(keys[owners == 1])


def test_near_copies_match_all_pairs(docs, texts):
    marks = [fingerprint((t or "").encode(), 4) for t in texts]
    group = list(range(len(marks)))
    for _ in marks:
        for i, a in enumerate(marks):
            group[i] = min(group[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 4)
    found = {r.doc_id: r.component_id for r in near_copy_groups(docs, 4).collect()}
    assert found == dict(enumerate(group))


def test_repeated_passages_match_brute_force(docs, texts):
    length, data = 50, [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    found = {r.doc_id: r for r in remove_repeated(docs, length).collect()}
    for k, d in enumerate(data):
        hit = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                hit[i : i + length] = True
        assert bytes(found[k].kept) == np.frombuffer(d, np.uint8)[~hit].tobytes()
        assert (found[k].n_bytes, found[k].n_removed) == (len(d), hit.sum())


@pytest.mark.parametrize("block", [500_000, 7])
def test_benchmark_passages(spark, docs, texts, block):
    item = " ".join(texts[11].split()[:25]).upper()
    items = spark.createDataFrame([(1, item), (2, None), (3, "nowhere to be found"), (4, texts[11]), (None, "a")], "item_id long, text string")
    found = {r.doc_id: r for r in find_overlap(docs, items, block=block).withColumn("n", words_hit(F.col("spans"))).collect()}
    assert len(found) == len(texts)
    assert sorted(found[11]["items"])[-1] == "4" and found[11].n == found[11].n_words
    assert found[texts.index("a")].n == 1 and found[texts.index("a")]["items"] == []
    assert find_overlap(docs, items.limit(0)).where(F.size("spans") > 0).count() == 0


def test_reordered_passage_at_the_start_of_a_text(spark):
    item = "one two three four five six seven eight nine ten"
    moved = "one three two four five six seven eight nine ten and more"
    common = "ten nine eight seven six five four two one"  # makes "three" the rarest word
    docs = spark.createDataFrame([(0, moved, "x"), (1, common, "x"), (2, moved, "x")], SCHEMA).coalesce(1)
    found = find_overlap(docs, spark.createDataFrame([("i", item)], "item_id string, text string"))
    assert {r.doc_id: (r["items"], r.near_items) for r in found.collect()} == {0: ([], ["i"]), 1: ([], []), 2: ([], ["i"])}


def test_corpus_drops_benchmark_items_with_a_word_put_in(spark, scratch):
    items = [[f"{name}{k}" for k in range(15)] for name in "ab"]
    rows = [("i", " ".join(items[0])), (None, " ".join(items[1]))]
    spark.createDataFrame(rows, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [" ".join([*item[:7], "new", *item[7:]]) for item in items] + ["a0 a1 a2 and then something else"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    assert [r.doc_id for r in drop_benchmark_passages(spark, docs, scratch).collect()] == [2]


def test_pieces_decode_to_the_text_and_repeat_by_key(docs):
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = encode(docs, pieces)
    assert decode(coded, pieces).where(F.col("decoded") != F.coalesce("text", F.lit(""))).count() == 0
    again = encode(docs.repartition(7), pieces).select("doc_id", F.col("piece_ids").alias("again"))
    assert coded.join(again, "doc_id").where("piece_ids <> again").count() == 0


def test_personal_data(spark):
    text = "Zoë wrote to a.b@c.org, paid with 4111 1111 1111 1111 from 10.0.0.1 or 999.1.1.1; +44 20 7946 0958"
    rows = [(i, text, "x") for i in range(2)] + [(5, None, "x"), (6, "1" * 20_000, "x"), (7, "🙂 x@y.zz_q@w.ee", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = find_personal_data(docs)
    spans = {r.doc_id: r.spans for r in found.select("doc_id", as_text(F.col("spans")).alias("spans")).collect()}
    wanted = [("email", r"\S+@[a-z]+\.[a-z]+"), ("card", "4111[ 1]+1"), ("ip", r"10\.0\.0\.1"), ("phone", r"\+.*")]
    assert spans[0] == ",".join(f"{k}:{re.search(p, text).start()}:{re.search(p, text).end()}" for k, p in wanted)
    assert (spans[5], spans[6], spans[7]) == ("", "", "email:2:8,email:8:15")
    masked = docs.join(found, "doc_id").where("doc_id = 7").select(generalised(F.col("text"), F.col("spans"))).first()[0]
    assert masked == "🙂 [EMAIL][EMAIL]"


def test_words_that_reveal_personal_data(spark):
    rows = [(i, f"{w} Quillfeather {v} at q@q.org today", "x") for i, (w, v) in enumerate([("Call", "works"), ("Mail", "lives"), ("Meet", "stays")])]
    rows += [(10 + i, f"some {w} today about k{i}@q.org", "x") for i, w in enumerate(["news", "work", "talk", "play"] * 5)]
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA)).where("doc_id = 0").select(as_text(F.col("spans"))).first()[0]
    assert found == "term:5:17,term:24:26,email:27:34"  # here "at" stands beside this address only, so it reveals it, too


def test_revealing_words_are_marked_in_all_texts(spark):
    far = "and so on " * 20
    around = [("Call", "works"), ("Mail", "lives"), ("Meet", "stays")] * 9
    rows = [(i, f"{w} Kim {v} at k@q.org today" + f" {far}kim" * (i == 0), "x") for i, (w, v) in enumerate(around)]
    rows += [(50, "🙂 ask KIM, not Kimberley", "x")]
    rows += [(100 + i, f"some {w} today about k{i}@q.org at call mail meet works lives stays", "x") for i, w in enumerate(["news", "work"] * 40)]
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA))
    spans = {r.doc_id: r.spans for r in found.select("doc_id", as_text(F.col("spans")).alias("spans")).collect()}
    assert spans[0] == "term:5:8,email:18:25,term:232:235"
    assert spans[50] == "term:6:9"


def test_main_text(spark):
    page = "<html><head><title>T</title></head><body><nav>menu</nav><div class='x'>About &copy; us</div><article><h1>H{0}</h1><p>one &amp;  t<b>w</b>o{0}<p>three<br>four</article><div id=comments>bad</div></body></html>"
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(9)] + [(20, None, None), (21, "", "<p>plain"), (22, "x", "<b<<>")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "H3 one & two3 three four"
    assert (found[20], found[21], len(found)) == ("", "plain", 12)


ARTICLE = "<h1>Title</h1><p>The article says something at length, {0} times over.</p>"


@pytest.mark.parametrize(
    "page",
    [
        "<div class='has-sidebar'><article>{a}</article><div class='sidebar'>other</div></div>",
        "<article><div class='elementor-widget'>{a}</div></article><div class='widget'>other</div>",
        "<article><div class='post-header'><h1>Title</h1></div>{p}</article><header>other</header>",
        "<form><div class='menu'>other</div><article>{a}</article></form>",
        "<div class='has-sidebar'><div>{a}</div></div><div class='footer'>other</div>",
        "<div class='comments-open'><article>{a}</article><nav>other</nav></div>",
        "<article>{a}</article><div class='comments'><article class='comment'>{long}</article></div>",
        "<article>{a}<div class='comments'>{long}</div><span class='ad'>other</span></article>",
        "<main>{a}</main><div class='related'><article>{long}</article></div>",
    ],
)
def test_names_do_not_hide_the_article(page):
    parts = {"a": ARTICLE, "p": ARTICLE.removeprefix("<h1>Title</h1>"), "long": "<p>other</p>" * 50}
    assert [text for _, text in page_blocks(page.format(**parts))] == ["Title", "The article says something at length, {0} times over."]


def test_notices_that_take_turns_are_left_out(spark):
    page = "<div class='x'>{1}</div><div class='y'>" + ARTICLE + "</div>"
    rows = [(i, "http://a.org/", page.format(i, ["Now open", "Closed on Sundays", "Call us"][i % 3])) for i in range(300)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    wanted = F.concat(F.lit("The article says something at length, "), "page_id", F.lit(" times over."))
    assert found.where(F.regexp_replace("text", "^Title ", "") == wanted).count() == 300


def test_toxicity_and_language_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = queries.read(spark, folder, "labels")
    toxic = queries.toxicity_report(spark, folder).where("held_out").join(labels, "doc_id")
    rates = toxic.groupBy("toxic").agg(F.avg("predicted")).collect()
    assert dict(rates)[1] > 0.85 and dict(rates)[0] < 0.02
    languages = queries.language_report(spark, folder).where("held_out").join(queries.read(spark, folder, "documents"), "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99


def test_no_word_code_begins_another():
    counts = np.array([900, 1, 2, 70, 70, 5, 33, 0, 2])
    found = word_codes(np.arange(9), counts, int(counts.sum()))
    assert found.marks.tolist() == [0, 2, 3, 4, 5, 6, 8]
    codes = [f"{c:024b}"[:n] for c, n in zip(found.codes.tolist(), found.sizes.tolist(), strict=True)]
    assert not any(a != b and b.startswith(a) for a in codes for b in codes) and len(set(codes)) == 8


def test_running_text_chances_add_up_to_one(spark):
    texts = ["a b a b c c a b", "b a c c b a a b", "c a b a b a c a"]
    marks = {w: int(hashes(np.frombuffer(w.encode(), np.uint8), np.array([0]), np.array([1]))[0]) for w in "abcx"}
    known = np.sort(np.array([marks[w] for w in "abc"]))
    codes = word_codes(known, np.array([8, 8, 8]), 31)  # four words of equal weight use up all codes
    model = fit_running(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), codes, 31)
    last = [model.word_costs(np.array([marks["a"], marks[w]]), np.zeros(2, int))[1] for w in "abcx"]
    assert sum(10.0 ** np.array(last)) == pytest.approx(1, abs=1e-5)


def test_repeated_words_are_looked_up_once(monkeypatch):
    """Made-up hashes: of 3,000 words only three differ, and one of them has no code."""
    codes = word_codes(np.array([10, 20, 30]), np.array([8, 8, 8]), 24)
    sought, search = [], np.searchsorted
    monkeypatch.setattr(running_text.np, "searchsorted", lambda a, v, *more: sought.append(np.size(v)) or search(a, v, *more))
    places = codes.places(np.tile([30, 25, 10], 1000))
    assert places.tolist() == [2, 3, 0] * 1000 and sought == [3]


def test_mixing_weights_come_from_counts_of_all_bits():
    """Made-up counts: the second of two predictors is right about the odds, the first says nothing."""
    found = np.array([[-2.0, 2, -2, 2], [-3, -3, 3, 3]])
    ones = 1e6 / (1 + np.exp(-found[1]))
    weights, refined = fit_weights(found, np.zeros(4, int), 1e6 - ones, ones, 2)
    assert weights[0] == pytest.approx([0, 1, 0], abs=0.01) and weights[1] == pytest.approx([0.3] * 3)
    assert bit_chances(found, np.zeros(4, int), weights, refined) == pytest.approx(ones / 1e6, abs=0.001)


def test_every_running_word_teaches_the_weights(spark, monkeypatch):
    """Made-up texts of 400,000 words: each bit of each word reaches the weights."""
    taught = []
    monkeypatch.setattr(running_text, "fit_weights", lambda *a: taught.append(a[2].sum() + a[3].sum()) or fit_weights(*a))
    marks = np.sort([int(hashes(np.frombuffer(w, np.uint8), np.array([0]), np.array([1]))[0]) for w in (b"a", b"b", b"c")])
    codes = word_codes(marks, np.full(3, 133_000), 400_000)
    texts = spark.range(1000).selectExpr("id as doc_id", "repeat('a b c a ', 100) as text")
    fit_running(texts, codes, 400_000)
    at = codes.places(np.array([int(hashes(np.frombuffer(w, np.uint8), np.array([0]), np.array([1]))[0]) for w in (b"a", b"b", b"c", b"a")]))
    assert taught == [100_000 * codes.sizes[at].sum(dtype=int)]


def test_languages_are_learned_from_whole_texts(spark):
    rng = np.random.default_rng(4)
    words = {"aa": ["tok", "mira", "sel", "unda"], "bb": ["grus", "pfelt", "och", "zwin"]}  # made-up languages
    say = lambda lang, n: " ".join(rng.choice(words[lang], n))
    header = say("aa", 150)
    rows = [(i, f"{header} {say('bb', 2000)}" if i % 2 else say("aa", 2000), "bb" if i % 2 else "aa") for i in range(120)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    held_out = spark.createDataFrame([(i, say(lang, 20), lang) for i, lang in enumerate(["aa", "bb"] * 20)], "doc_id long, text string, lang string")
    assert identify_language(held_out, model).where("lang <> lang_pred").count() == 0


def test_slot_counts_of_all_tasks_are_added(spark):
    def run(batches):
        for batch in batches:
            counts = np.zeros(100_000, np.int64)
            np.add.at(counts, batch.column(0).to_numpy() % 70_000, 200)  # sums of two do not fit into one byte
            yield from packed(counts)

    found = add_up(spark.range(0, 140_000, 1, 6).mapInArrow(run, PACKED), 100_000)
    assert (found[:70_000] == 400).all() and not found[70_000:].any()
