"""Corpus operators on small made-up texts, against brute force, round trips and known answers."""

import hashlib
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from vitrina.llm import captures, decontaminate, html_text, language, packing, quality, repeats, simhash, token_files
from vitrina.llm.common import connected_components, scratch_path
from vitrina.llm.tokens import WordTokenizer, default_tokenizer

VOCABULARY = [a + b for a in "mok tir bel sun dra fen gol".split() for b in "a e i o u an er is".split()]
DOCUMENTS = "doc_id bigint, text string, lang string, source string, bits string, gram int, start int, n int, key string, file string"


def prose(seed, n):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def documents(spark, texts, sources=None):
    """Rows with columns whose names the operators use inside."""
    rows = [(k, t, "xx", (sources or {}).get(k, "host"), "b", 1, 2, 3, "k", "f") for k, t in texts]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def odd_texts():
    """Null, empty, blank, very long, repeated and edited texts, and a row given twice."""
    long, plain = prose(1, 30_000), prose(2, 300)
    edited = plain.split()
    edited[150] = "edited"
    texts = {1: None, 2: "", 3: " \t\n", 4: long, 5: plain, 6: plain, 7: " ".join(edited), 8: "one", 9: "Two words",
             10: prose(3, 90) + " " + " ".join(plain.split()[40:120]), 11: "la " * 400, 12: "ééé ñ 中文 " * 40, 13: "12 ### 34"}
    return [*texts.items(), (5, plain)]


def as_dict(df, key="doc_id"):
    return {row[key]: row.asDict() for row in df.collect()}


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    links = [*chain, *((1, k) for k in range(2, 40)), (None, 5), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {k: 1 for k in range(1, 40)}


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, seed=42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, odd_texts):
    found = as_dict(simhash.near_duplicates(documents(spark, odd_texts)))
    texts = dict(odd_texts)
    for k in texts.keys() - {4}:
        assert found[k]["fingerprint"] == f"{slow_fingerprint(texts[k]):016x}"
    assert [found[k]["component_id"] for k in (1, 2, 3, 5, 6)] == [1, 1, 1, 5, 5]
    assert simhash.near_duplicates(documents(spark, odd_texts)).count() == len(odd_texts)


def test_dense_groups_keep_every_link(spark):
    """Fingerprints around a few centres, more under one key than are compared pair by pair."""
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for centre in list(prints)[:3]:
        for _ in range(250):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))))
    values = np.array(sorted(prints), np.uint64)
    table = spark.createDataFrame([(int(x), k) for k, x in enumerate(values.view(np.int64))], "bits bigint, doc_id bigint")
    got = {r["node"]: r["component"] for r in connected_components(simhash._similar_pairs(table, 2)).collect()}
    parent = list(range(len(values)))

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for k in range(len(values)):
        for other in np.flatnonzero(np.bitwise_count(values[k + 1:] ^ values[k]) <= 2):
            a, b = sorted((top(k), top(k + 1 + int(other))))
            parent[b] = a
    assert [got.get(k, k) for k in range(len(values))] == [top(k) for k in range(len(values))]


def test_languages(spark):
    common = {"en": "the of and to in is that with for on", "de": "der die und das ist nicht mit ein zu den"}
    rows = [(k, " ".join(random.Random(k).choices(common[lang].split(), k=60)), lang) for k in range(80) for lang in [("en", "de")[k % 2]]]
    docs = spark.createDataFrame([*rows, (100, None, "en"), (101, "", None), (102, "12 +", "de"), (103, "THE OF and", None)],
                                 "doc_id bigint, text string, lang string")
    found = as_dict(language.identify(docs, language.learn_profiles(docs.where("doc_id < 40"))))
    assert all(found[k]["lang_pred"] == lang for k, _, lang in rows)
    assert [found[k]["lang_pred"] for k in (100, 101, 102, 103)] == ["und", "und", "und", "en"]
    assert all(0 <= x["score"] <= 1 for x in found.values())


def test_ngrams_of_a_text():
    """a twice and b; _a twice, ab, b_, a_; _ab, ab_, _a_."""
    grams, counts = language.ngram_counts("Ab, a")
    assert len(grams) == 9 and counts.sum() == 11 and sorted(counts)[-2:] == [2, 2]


def test_quality_measures(spark, odd_texts):
    found = as_dict(quality.quality_verdicts(documents(spark, odd_texts)))
    for k, text in odd_texts:
        words = (text or "").split()
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = {w for w in windows if windows.count(w) > 1} if len(windows) < 2000 else set()
        repeated = {i + j for i, w in enumerate(windows) if w in seen for j in range(8)}
        row = found[k]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert found[13]["n_symbols"] == 3 and not found[11]["kept"] and found[5]["kept"]


def test_trusted_hosts_are_given_the_benefit_of_the_doubt(spark):
    good = {k: prose(k, 50) for k in range(200)}
    marked = {k: prose(k, 50) + " |" * 20 for k in (500, *range(600, 650))}
    found = as_dict(quality.quality_verdicts(documents(spark, [*good.items(), *marked.items()], {k: "table farm" for k in range(600, 650)})))
    assert all(found[k]["kept"] for k in good) and found[500]["kept"] and not found[600]["kept"]


def test_a_few_repeated_lines_count_only_on_hosts_that_are_clearly_worse(spark):
    lines = lambda k: f"{prose(k, 30)}\nRead more\nRead more"
    symbols = {k: prose(k, 50) + " |" * 20 for k in range(100, 1000, 100)}
    texts = {k: prose(k, 50) for k in range(1000)} | symbols | {k: lines(k) for k in (50, 150, *range(960, 1000))}
    short = {k: "too short" for k in range(2000, 2200)}
    hosts = {k: f"host{k // 100}" if k < 950 else "farm" for k in texts} | {k: f"host{k % 9}" for k in short}
    found = as_dict(quality.quality_verdicts(documents(spark, [*texts.items(), *short.items()], hosts)))
    assert found[50]["kept"] and found[150]["kept"] and not any(found[k]["kept"] for k in range(960, 1000))
    rates = {hosts[k]: found[k]["failure_rate"] for k in texts}
    assert rates["farm"] > 0.5 and max(x for host, x in rates.items() if host != "farm") < 0.1


def test_hosts_that_do_not_differ_rescue_no_marked_up_text(spark):
    texts = {k: prose(k, 50) + " |" * 20 * (k % 10 == 0) for k in range(400)}
    found = as_dict(quality.quality_verdicts(documents(spark, texts.items(), {k: f"host{k // 100}" for k in texts})))
    assert {k for k in texts if not found[k]["kept"]} == set(range(0, 400, 10))


def test_main_text():
    prose_ = "The first of the parts is here, and it was written for you with care. " * 3
    page = f"""<html><head><title>no</title><style>p {{}}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>
        <div class="cookie-notice">We use cookies and that is all there is to it for you.</div>
        <article><h1>Tom &amp; Ann</h1><p>{prose_}<p>A <b>short</b>\n one.</p><script>if (a < b) "</p>"</script>
        <div class="comments"><p>{prose_} said a reader</p></div></article>
        <aside>{prose_}</aside><form><p>{prose_}</p></form><footer>&copy; all of it</footer></body></html>"""
    assert html_text.main_text(page) == " ".join(f"Tom & Ann {prose_} A short one.".split())
    assert [html_text.main_text(x) for x in (None, "", "<", "<p", "<!--")] == [""] * 5


def test_layout_names_around_an_article_do_not_hide_it():
    text = "The first of the parts is here, and it was written for you with care. " * 3
    more = "<div class='comments'><article class='comment'><p>And this is what a reader has said about it, to all of us.</p></article></div>"
    for start, end in (("<div class='layout has-sidebar'>", "</div>"), ("<div id='sidebar-right'>", "</div>"), ("<form id='page'>", "</form>")):
        assert html_text.main_text(f"{start}<article><p>{text}</p></article>{more}{end}") == text.strip()
    assert html_text.main_text(f"<div class='layout has-sidebar'><p>{text}</p></div>{more}") == text.strip()
    assert html_text.main_text(f"<article><p>{text}</p></article>{more}<aside><article>{text}</article></aside>") == text.strip()


@pytest.mark.parametrize("text", [
    "Сегодня утром жители города увидели первый снег, который шёл всю ночь и покрыл улицы, крыши домов и деревья в парке.",
    "今天早上，城里的居民看到了今年的第一场雪。大雪下了一整夜，覆盖了街道、屋顶和公园里的树木。",
    "Esta manhã os moradores da cidade viram a primeira neve, que caiu durante toda a noite e cobriu ruas, telhados e árvores."])
def test_pages_in_languages_without_stop_words(text):
    link = f"<p><a href=x>{text}</a></p>"
    for page in (f"<div><p>{text}</p><p>{text}</p>{link}</div>", f"<article><p>{text}</p>{link}<p>{text}</p></article>"):
        assert html_text.main_text(f"<nav>{text}</nav>{page}<footer>{text}</footer>") == f"{text} {text}"
    assert html_text.main_text(f"<article><p>{text[:30]}</p>{link}</article>") == text[:30].strip()


def test_page_rows(spark):
    pages = spark.createDataFrame([(1, None, None), (None, "u", "<article>x &lt; y</article>")], "page_id bigint, url string, html string")
    assert {tuple(r) for r in html_text.extract(pages).collect()} == {(1, None, "", 0), (None, "u", "x < y", 5)}


def test_word_cache_gives_the_tokenizers_ids():
    from tokenizers import Tokenizer

    plain, cached, rng = Tokenizer.from_file(default_tokenizer()), WordTokenizer(default_tokenizer()), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices("aA bB\t\n\xa0 'sdtll1²½_-.,ÀéİΣσς́中あ\x1c\x85😀", k=rng.randrange(25)))
        assert np.frombuffer(cached.encode([text])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing(spark, odd_texts):
    texts = dict(odd_texts)
    pieces = packing.pack(packing.token_pieces(documents(spark, texts.items()))).toPandas().sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id")["length"].cumsum()
    assert ((ends - pieces["length"]) == pieces["offset"]).all() and ends.max() <= 2048
    assert pieces["sequence_id"].nunique() == -(-pieces["length"].sum() // 2048)
    tokenizer = WordTokenizer(default_tokenizer())
    for doc_id, own in pieces.groupby("doc_id"):
        ids = b"".join(own.sort_values("piece")["ids"])
        assert ids == tokenizer.encode([texts[doc_id]])[0] + bytes(4)
        assert all(zlib.crc32(a) == b for a, b in zip(own["ids"], own["ids_crc32"], strict=True))


def test_fillings_use_every_piece_and_few_bins():
    rng = random.Random(2)
    counts = {rng.randrange(1, 101): rng.randrange(1, 500) for _ in range(60)}
    bins = packing.fill_bins(dict(counts), 100)
    used = {}
    for filling, times in bins:
        assert sum(k * n for k, n in filling.items()) <= 100
        for k, n in filling.items():
            used[k] = used.get(k, 0) + n * times
    rooms = []  # first-fit decreasing, for comparison
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            k = next((k for k, room in enumerate(rooms) if room >= length), len(rooms))
            rooms[k:k + 1] = [(rooms[k] if k < len(rooms) else 100) - length]
    assert used == counts and sum(t for _, t in bins) <= 1.01 * len(rooms)
    assert packing.fill_bins({}) == []


@pytest.mark.parametrize("block", [2, 14, 1 << 20])
def test_token_files(spark, odd_texts, tmp_path, block):
    texts = [(k, None if k == 4 else t) for k, t in odd_texts]
    where = token_files.write_token_files(documents(spark, texts).coalesce(2), f"file://{tmp_path}")
    sizes = {k: len(WordTokenizer(default_tokenizer()).encode([t])[0]) // 4 for k, t in texts}
    counts = token_files.token_counts(where.select("file"), block=max(block, 2 * 50) if block == 2 else max(block, 1000))
    rows = where.join(counts, ["file", "position"]).collect()
    assert len(rows) == len(texts) and all(r["n_tokens"] == sizes[r["doc_id"]] for r in rows)


def test_tokens_after_the_last_separator(spark, tmp_path):
    sep = token_files.SEPARATOR
    for name, ids in {"a": [5, sep, sep, 6, 7, 8], "b": [sep], "c": []}.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    files = spark.createDataFrame([(f"file://{tmp_path}/{x}",) for x in "aabc"], "path string")
    found = sorted((r["file"][-1], r["position"], r["n_tokens"]) for r in token_files.token_counts(files, block=4).collect())
    assert found == [("a", 0, 1), ("a", 1, 0), ("a", 2, 3), ("b", 0, 0)]


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 20_000
    rows = [(1, "http://www.Example.org/a?b#c", long), (2, None, None), (3, "", ""), (4, "https://example.org:80/a", long),
            (5, "x", "y"), (6, "http://a.example.org/ two\nlines", "z"), (7, "x", long)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("key", F.lit(1))
    folder = scratch_path(spark, "test-archives")
    index = captures.write_index(captures.write_archives(pages, folder), folder)
    found = as_dict(captures.read_records(captures.find_captures(pages, index)), "page_id")
    assert {k: x["refers_to"] for k, x in found.items()} == {1: 7, 2: 3, 3: None, 4: 7, 5: None, 6: None, 7: None}
    assert all(found[k]["payload_bytes"] == len((h or "").encode()) for k, _, h in rows)
    assert bytes(found[7]["payload"]).decode() == long and found[1]["payload"] is None
    missing = spark.createDataFrame([(1, "http://nowhere.org")], "page_id bigint, url string")
    assert captures.find_captures(missing, index).count() == 0


def test_every_capture_of_a_page_is_read_back(spark):
    rows = [(1, "http://a.org/x", f"version {k}") for k in range(2500)] + [(None, None, "one"), (None, None, "two"), (2, "http://a.org/x", "y"), (2, "http://a.org/x", "y")]
    folder = scratch_path(spark, "archives")
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    index = captures.write_index(captures.write_archives(pages, folder), folder)
    found = captures.read_records(captures.find_captures(pages, index), ["page_id", "payload"]).collect()
    assert sorted((r["page_id"] or 0, r["payload"].decode()) for r in found) == sorted((a or 0, text) for a, _, text in rows)


def test_benchmark_items(spark):
    items = {k: prose(1000 + k, 14 + k) for k in range(40)}
    rng, texts, edited = random.Random(3), {}, {}
    for k, item in items.items():
        words = item.split()
        for _ in range(k % (decontaminate.edits_allowed(len(words)) + 1)):
            words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
        edited[k] = " ".join(words).upper().replace(" ", ", ", 2)
        texts[k] = f"{prose(2000 + k, 70)} {edited[k]}. {prose(3000 + k, 70)}"
    texts |= {k: prose(4000 + k, 300) for k in range(100, 200)} | {200: None, 201: "", 202: items[5], 203: "la " * 5000}
    table = spark.createDataFrame([*items.items(), (99, None), (98, "")], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(documents(spark, texts.items()), table).collect()}
    expected = {(k, k) for k in items} | {(202, 5)}
    assert found <= expected and len(found) >= 0.95 * len(expected)


def slow_repeats(texts, depth, words, keep_first):
    parts = {k: (t or "").encode().split() if words else (t or "").encode() for k, t in texts.items()}
    places = {}
    for k in sorted(parts):
        for i in range(len(parts[k]) - depth + 1):
            places.setdefault(hash(tuple(parts[k][i:i + depth])), []).append((k, i))
    gone = {k: np.zeros(len(x), bool) for k, x in parts.items()}
    for found in places.values():
        for k, i in (found[1:] if keep_first else found if len(found) > 1 else []):
            gone[k][i:i + depth] = True
    kept = {k: [x for x, y in zip(parts[k], gone[k], strict=True) if not y] for k in parts}
    return {k: (int(gone[k].sum()), hashlib.sha256(b" ".join(kept[k]) if words else bytes(kept[k])).hexdigest()) for k in parts}


@pytest.mark.parametrize("kind, keep_first", [(repeats.WORDS, True), (repeats.BYTES, False), (repeats.WORDS, False)])
def test_repeated_windows(spark, odd_texts, monkeypatch, kind, keep_first):
    texts = {k: t if k != 4 else prose(1, 900) for k, t in odd_texts} | {20: prose(9, 200) + "\n" + prose(1, 900)[900:3000]}
    found = as_dict(repeats.remove_repeats(documents(spark, texts.items()), kind, keep_first))
    assert {k: (x["n_removed"], x["kept_sha256"]) for k, x in found.items()} == slow_repeats(texts, kind.depth, kind.words, keep_first)
    assert found[1]["text"] is None and found[9]["text"] == "Two words"


@pytest.mark.parametrize("kind, keep_first", [(repeats.BYTES, False), (repeats.BYTES, True), (repeats.WORDS, True)])
def test_repeated_windows_of_edited_copies(spark, kind, keep_first):
    """Copies of one text, each with edits of its own, so that windows are shared in part."""
    texts = {}
    for k in range(24):
        change = random.Random(k)
        text = prose(90, 350)
        for _ in range(k % 4):
            at = change.randrange(len(text))
            text = text[:at] + change.choice(["", "x", " new "]) + text[at + change.randrange(3):]
        texts[k] = text[change.randrange(300):] if k % 3 else text
    found = as_dict(repeats.remove_repeats(documents(spark, texts.items()), kind, keep_first))
    assert {k: (x["n_removed"], x["kept_sha256"]) for k, x in found.items()} == slow_repeats(texts, kind.depth, kind.words, keep_first)


def test_long_texts_are_looked_at_in_parts(monkeypatch):
    values = repeats.symbols(prose(6, 3000), repeats.WORDS)
    monkeypatch.setattr(repeats, "_CHUNK", 700)
    assert sum(int(x[1].sum()) for x in repeats.runs(values, repeats.WORDS)) == len(values) - 19


def test_empty_tables(spark):
    docs = documents(spark, [])
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    folder = scratch_path(spark, "test-empty")
    found = [
        simhash.near_duplicates(docs), language.identify(docs, language.learn_profiles(docs)), quality.quality_verdicts(docs),
        token_files.token_counts(token_files.write_token_files(docs, folder).select("file")), html_text.extract(pages),
        decontaminate.contaminated(docs, items), repeats.remove_repeats(docs, repeats.BYTES, False), packing.pack(packing.token_pieces(docs)),
        captures.read_records(captures.find_captures(pages, captures.write_index(captures.write_archives(pages, folder), folder))),
    ]
    assert [x.count() for x in found] == [0] * len(found)
