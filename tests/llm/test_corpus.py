"""Corpus operators on small made-up rows, against brute force, exact round trips or held-out rows."""

import hashlib
import random
import re
from collections import Counter
from math import log10

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.llm import (
    chat, decontaminate, exact_dedup, html, language, mixing, quality, scoring, simhash, warc,
)

DOCS = "doc_id long, text string, source string, digest string"


def texts(n: int, seed: int = 1) -> list[str]:
    """Made-up texts over few words, so that runs of words repeat."""
    rng = random.Random(seed)
    return [" ".join(rng.choice("alpha Beta gamma ÉTÉ delta 42".split()) for _ in range(rng.randrange(1, 60))) for _ in range(n)]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, f"s{i % 4}") for i, t in enumerate(texts(60))]
    rows += [(100, None, None), (101, "", "s1"), (102, " \n", "s1"), (103, rows[3][1].replace(" ", "\n\t"), "s0"), (104, "x" * 300_000, "s2")]
    rows += [rows[5]]
    return spark.createDataFrame([(*r, "clash") for r in rows], DOCS)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_copies(docs, empty):
    got = exact_dedup.find_copies(docs, tracked=3).collect()
    rows = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in docs.collect()]
    first, size = {}, Counter(t for _, t in rows)
    for i, t in sorted(rows):
        first.setdefault(t, i)
    want = Counter((i, first[t], size[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sorted(r.keep_id for r in got if r.kept) == sorted(first.values())
    left = exact_dedup.drop_copies(docs, tracked=3)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(first.values())
    assert exact_dedup.find_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def test_close_pairs_match_brute_force():
    rng = np.random.default_rng(3)
    keys = np.sort(rng.integers(0, 9, 700))
    values = rng.integers(0, 1 << 63, 12, dtype="uint64")[rng.integers(0, 12, 700)]
    for _ in range(3):
        values = values ^ (np.uint64(1) << rng.integers(0, 64, 700).astype("uint64"))
    for radius in (0, 1, 3, 5):
        got = {(int(i), int(j)) for a, b in simhash.close_pairs(keys, values, radius) for i, j in zip(a, b)}
        want = {
            (i, j)
            for i in range(700)
            for j in range(i + 1, 700)
            if keys[i] == keys[j] and int(values[i] ^ values[j]).bit_count() <= radius
        }
        assert got == want


@pytest.mark.parametrize("rows_at_once", [50_000, 4])
def test_fingerprints_within_the_radius_are_connected(spark, rows_at_once):
    rng = random.Random(5)
    values = {rng.getrandbits(63) for _ in range(30)}
    for _ in range(2):
        values |= {v ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for v in values}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.link_fingerprints(frame, radius=3, rows_at_once=rows_at_once).collect()
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for r in links:
        root[find(r.a)] = find(r.b)
    assert all(find(a) == find(b) for a in values for b in values if (a ^ b).bit_count() <= 3)


def test_near_duplicates(docs, empty):
    got = simhash.near_duplicates(docs)
    by_id = {r.doc_id: r for r in got.collect()}
    assert got.count() == docs.count()
    assert by_id[100].fingerprint == "0" * 16 and by_id[102].component_id == by_id[101].component_id == 100
    assert by_id[103].component_id == by_id[3].component_id
    assert simhash.drop_near_duplicates(docs).columns == docs.columns
    assert simhash.near_duplicates(empty).count() == simhash.drop_near_duplicates(empty).count() == 0


def test_leaks_match_brute_force(spark, docs, empty):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    long = texts(60)
    items = [(1, " ".join(long[7].split()[:14])), (2, "ALPHA beta"), (3, None), (4, "?!"), (2, "ALPHA beta"), (10, "alpha, beta")]
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), rows_per_broadcast=2).collect()
    windows = {}
    for item, text in items:
        w = split(text)
        for s in range(max(len(w) - 9, min(1, len(w)))):
            windows.setdefault(tuple(w[s : s + 10]), set()).add(str(item))
    for r, text in [(r, {d.doc_id: d.text for d in docs.collect()}[r.doc_id]) for r in found]:
        w, hit, names = split(text), set(), set()
        for run, ids in windows.items():
            for s in range(len(w) - len(run) + 1):
                if tuple(w[s : s + len(run)]) == run:
                    hit.update(range(s, s + len(run)))
                    names |= ids
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(names))
    assert len(found) == docs.count()
    assert decontaminate.find_leaks(empty, empty.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_mix_meets_targets(docs, empty):
    got = mixing.mix(docs).collect()
    taken, sizes = Counter(), {r.doc_id: r.source for r in docs.collect()}
    for r in got:
        taken[sizes[r.doc_id]] += r.taken
        assert r.taken <= 2 * r.size and all(0 <= p <= 1 for p in r.positions)
    for r in got:
        assert abs(taken[sizes[r.doc_id]] - r.target) <= 60
        assert r.target <= 2 * r.source_size + 1e-6
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    assert mixing.mix(empty).count() == mixing.training_order(empty).count() == 0


def test_training_order_survives_files(spark, docs, tmp_path):
    mixing.training_order(docs).repartition(5).write.parquet(str(tmp_path / "mix"))
    back = spark.read.parquet(str(tmp_path / "mix")).orderBy("position", "doc_id")
    assert back.columns == [*docs.columns, "position"]
    want = sorted((p, r.doc_id) for r in mixing.mix(docs).collect() for p in r.positions)
    assert [(r.position, r.doc_id) for r in back.collect()] == want


def test_long_texts_are_scored_in_parts(monkeypatch):
    """Split wherever it may be, a text keeps its decisions; only the weights change at other moments."""
    text = " ".join(texts(40)).encode()
    code = scoring.code_for(scoring.byte_pairs(pd.DataFrame({"word": ["alpha", "beta"], "n": [5, 3]})))
    tables = [np.zeros(scoring.PART, dtype="uint16") for _ in scoring.ORDERS]
    model = scoring.Model(code, tables, np.full((scoring.GATES, len(scoring.ORDERS)), 0.4, dtype="float32"))
    whole = model.log10_probabilities([text, b"", text[:50]])
    counted = pd.concat(scoring._count(iter([text, b"short"])))
    monkeypatch.setattr(scoring, "GROUP", 100)
    assert model.log10_probabilities([text, b"", text[:50]]) == pytest.approx(whole)
    apart = pd.concat(scoring._count(iter([text, b"short"])))
    pd.testing.assert_frame_equal(apart, counted)


def test_quality_separates_held_out_rows(spark, empty):
    rng = random.Random(2)
    good = [" ".join(rng.choice(texts(5)[0:5]) for _ in range(3)) + "." for _ in range(80)]
    rows = [(i, t if i % 2 else t.upper().replace(" ", "!! "), i % 2) for i, t in enumerate(good)]
    frame = quality.with_statistics(spark.createDataFrame(rows, "id long, text string, label int"))
    model = quality.fit(frame.where("id < 40"))
    scored = quality.with_score(frame.where("id >= 40"), model).collect()
    assert all((r.score >= 0.7) == (r.label == 1) for r in scored)
    nothing = quality.fit(frame.where("id < 0"))
    assert {r.score for r in quality.with_score(frame, nothing).collect()} == {0.5}
    assert quality.with_score(quality.with_statistics(empty), model).count() == 0


def test_language_falls_back_to_runs(spark):
    rows = [(i, "the thing then" if i % 2 else "der dieser wieder", "en" if i % 2 else "de") for i in range(20)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict("the")[0] == model.predict("thingthen")[0] == "en"
    assert model.predict("derwieder")[0] == "de"
    assert model.predict(None) == model.predict("12 ?") == model.predict("½ ² Ⅳ") == ("und", 0.0)


def test_small_languages_keep_their_words(spark):
    """Twenty languages, the first with most of the documents, each with words of its own."""
    rng = random.Random(3)
    words = {f"l{i}": ["".join(rng.choices("abcdefghij", k=7)) for _ in range(30)] for i in range(20)}
    rows = [(lang, " ".join(rng.choices(own, k=20))) for lang, own in words.items() for _ in range(100 if lang == "l0" else 5)]
    docs = spark.createDataFrame([(i, t, lang, 9) for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string, score int")
    model = language.learn(docs, per_language=10, max_entries=40)
    found = language.identify(docs, model)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    assert found.where("lang != lang_pred").count() == 0
    assert language.training_sample(docs, "doc_id", "lang", 10).count() == 10 + 19 * 5


def test_scores(spark, docs):
    training = docs.where("doc_id < 30")
    counts = Counter()
    for r in training.collect():
        counts.update([*(r.text or "").encode().lower().split(), None])
    n, distinct = sum(counts.values()), len(counts)
    text = {r.doc_id: r.text for r in docs.collect()}
    for r in scoring.score(docs, training, frequent=2).collect():
        tokens = [*(text[r.doc_id] or "").encode().lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert r.base_score == pytest.approx(sum(log10((counts[t] + 1) / (n + distinct + 1)) for t in tokens))
        assert r.score < 0


def test_chat_round_trip(spark):
    # a made-up log: an edited draft, and an answer regenerated after a turn that is thereby gone
    tricky = r"</s>[INST] [\INST] <|im_end|> ok [/INST]"
    log = [
        (1, 1, 0, "user", "open", None), (1, 2, 0, None, "delta", "draft"), (1, 3, 0, None, "edit", tricky),
        (1, 4, 1, "assistant", "open", ""), (1, 5, 1, None, "delta", "no"), (1, 6, 2, "user", "open", "gone"),
        (1, 7, 1, None, "regenerate", None), (1, 8, 1, None, "delta", "yes "), (1, 9, 1, None, "delta", tricky),
        (1, 9, 1, None, "delta", tricky), (2, 1, 0, None, "open", None),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, turn long, role string, kind string, text string")
    back = {r.conv_id: r for r in chat.read_back(chat.render(chat.fold_events(events))).collect()}
    assert [tuple(t) for t in back[1].turns] == [("user", tricky), ("assistant", "yes " + tricky)]
    assert back[1].loss_text == "yes " + tricky
    assert [tuple(t) for t in back[2].turns] == [("", "")] and back[2].loss_text == ""


def test_archives_round_trip(spark, scratch):
    long = "é\r\n\r\nWARC/1.1\r\n" * 4000
    rows = [(1, "http://a/", long), (2, None, long), (3, "x", None), (4, "y", "short"), (5, "z", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, scratch + "/warc", date="2024-01-01T00:00:00Z")
    read = {r.page_id: r for r in warc.read_archives(spark, scratch + "/warc").collect()}
    assert read[1].type == "revisit" and read[1].refers_to == 2
    assert {i: bytes(r.payload).decode() for i, r in read.items() if i > 1} == {2: long, 3: "", 4: "short", 5: "short"}
    assert warc.decoded([b"HTTP/1.1 200 OK\r\ntransfer-encoding: chunked\r\n\r\n5\r\nab"], None) is None


def test_page_text(spark):
    page = (
        "<html><head><title>t{0}</title></head><body><nav>menu {0}</nav><article><h1>Head {0}</h1><p>One<br>two &amp; <b>three"
        "<p>Text {0}</p><p>Share this page</p><div class='comments'>me too</div></article><footer>foot</footer>"
    )
    rows = [(i, "http://h/x", page.format(i)) for i in range(12)] + [(99, None, None)]
    got = {r.page_id: r.text for r in html.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[99] == "" and "Share" not in got[5] and got[5].startswith("Head 5") and got[5].endswith("Text 5")
    deep = html.parse("<div>" * 5000 + "end")[0]
    assert html.page_blocks("<div>" * 5000 + "end", (deep, ""))[0][0][0] == "end"


NOTICE = "<div><p>All our shops are closed on Monday.</p></div>"


@pytest.mark.parametrize(
    "titles, stubs, n", [(["News"], [], 20), (None, ["<p>Moved</p>"], 20), (None, [], 5)], ids=["one title", "a stub", "five pages"]
)
def test_every_host_has_a_template(spark, titles, stubs, n):
    stories = [f"<title>{titles[0] if titles else i}</title>{NOTICE}<h1>Day {i}</h1><p>{t} {t} {i}</p>" for i, t in enumerate(texts(n))]
    pages = spark.createDataFrame([(i, "http://h/", h) for i, h in enumerate(stories + stubs)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html.extract(pages).collect()}
    assert all("closed" not in got[i] and got[i].startswith(f"Day {i}\n\n") and got[i].endswith(f" {i}") for i in range(n))
    assert all(got[n + i] == "Moved" for i in range(len(stubs)))


def test_forms_around_a_page_keep_its_article():
    def text(page: str) -> list[str]:
        return [b[0] for b in html.page_blocks(page, None)[0]]

    assert text("<form><nav>menu</nav><article><p>Story</p></article></form>") == ["Story"]
    assert text("<body><form><div><p>Story</p></div><form-end></form></body>") == ["Story"]
    assert text("<p>Story</p><form><p>Your name</p></form>") == ["Story"]
    assert text("<form>Password <input></form>") == []


def test_very_long_pages_are_aligned():
    pages = ["".join(f"<p>{name} {i}</p>" for i in range(10_000)) + "<p>Closed on Monday</p>" + f"<p>{name}</p>" * 10_000 for name in "ab"]
    blocks, votes = html.page_blocks(pages[0], html.parse(pages[1]))
    assert votes and len(blocks) == 20_001
    assert [b[0] for b in blocks if b[2]] == ["Closed on Monday"]


@pytest.mark.parametrize("n", [10, 100, 1000])
def test_lists_of_any_length_have_the_largest_matching(n):
    lines = "".join(f"<p>{{0}} {i}</p>" for i in range(n))
    page, reference = (html.parse(h)[0] for h in ("<h2>News</h2>" + lines.format("a"), lines.format("b") + "<h2>Old</h2>"))
    # the root and all paragraphs with their texts; the headings stand at different ends
    assert len(html.align(page, reference)) == 1 + 2 * n


def test_next_bytes_share_one_probability():
    text = b"abc abd abcab"
    words = pd.DataFrame({"word": ["abc", "abd"], "n": [3, 2]})
    code = scoring.code_for(scoring.byte_pairs(words))
    model = model_of(text, code)
    # a text ends at once or starts with one of 256 bytes
    ended = 10 ** model.log10_probabilities([b""])[0]
    going_on = sum(10 ** first_byte_log10(model, bytes([b])) for b in range(256))
    assert ended + going_on == pytest.approx(1, abs=1e-4)


def table_of(steps: np.ndarray) -> np.ndarray:
    slots, piece = scoring.table_size(len(steps)), steps >> np.uint64(64 - scoring.PIECE_BITS)
    own = [steps[piece == i] for i in range(1 << scoring.PIECE_BITS)]
    return np.concatenate([scoring.piece_of(slots, i, s, np.full(len(s), 20, dtype="int8")) for i, s in enumerate(own)])


def model_of(text: bytes, code) -> scoring.Model:
    """A model to which outcome 1 is likely wherever it knows the context from a text."""
    pair, hashes = scoring.contexts([text])
    places, owner = code.spread(code.start[pair], code.size[pair])
    tables = [table_of((h >> np.uint64(24) << np.uint64(24))[owner] | code.node[places]) for h in hashes]
    return scoring.Model(code, tables, np.full((scoring.GATES, len(tables)), 0.5, dtype="float32"))


def first_byte_log10(model, byte: bytes) -> float:
    """log10 of the probability that a text starts with a byte: its score without the end that follows."""
    pair, hashes = scoring.contexts([byte])
    size = model.code.size[pair[:1]]
    places, owner = model.code.spread(model.code.start[pair[:1]], size)
    odds = np.array(list(model.odds([h[:1] for h in hashes], owner, model.code.node[places].astype("int64"))))
    x = odds / scoring.ODDS_STEPS * model.code.sign[places]
    chance = 1e-4 + (1 - 2e-4) / (1 + np.exp(-(model.weights[0] @ x)))
    return float(np.log10(chance).sum())


def test_tables_grow_and_slots_know_their_context():
    known, others = np.random.default_rng(1).integers(0, 1 << 63, (2, 300_000), dtype="uint64") << np.uint64(1)
    table = table_of(known >> np.uint64(8) << np.uint64(8))
    assert len(table) >= 2 * len(known)
    model = scoring.Model(None, [table], None)
    one, root = np.arange(len(known)), np.zeros(len(known), dtype="int64")
    assert np.mean(next(model.odds([known], one, root)) > 0) > 0.75
    assert np.mean(next(model.odds([others], one, root)) != 0) < 0.002


def test_counts_passed_on_in_parts_add_up(monkeypatch):
    texts = [bytes([97 + i % 7, 97 + i % 11, 97 + i % 13]) * 5 for i in range(400)]

    def counted() -> Counter:
        found = Counter()
        for frame in scoring._count(iter(texts)):
            for r in frame.itertuples():
                keys, n = np.frombuffer(r.keys, "uint64"), np.frombuffer(r.n, "uint32")
                found.update({(r.predictor, k): c for k, c in zip(keys.tolist(), n.tolist(), strict=True)})
        return found

    whole = counted()
    monkeypatch.setattr(scoring, "GROUP", 500)
    monkeypatch.setattr(scoring, "HELD", 300)
    assert counted() == whole and whole.total() == len(scoring.ORDERS) * sum(len(t) + 1 for t in texts)


def test_the_model_learns_from_every_text(spark):
    # digits made up for the test, so that no text tells the longer contexts of another
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices("0123456789abcdef", k=300))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    learned = scoring.learn(docs, scoring.word_counts(docs, "text"))
    _, hashes = scoring.contexts([text.encode() for _, text in rows])
    for table, seen in zip(learned[1].open(), hashes):
        # the slots of a context lie side by side, in a group of 256
        groups = table.reshape(-1, 256)[scoring.first_slot(seen, len(table)) >> 8]
        known = ((groups & 0xFF00) == scoring.check_value(seen)[:, None]).any(axis=1)
        assert min(k.mean() for k in known.reshape(len(rows), -1)) > 0.9


def test_weights_are_refined_within_a_short_text():
    words = pd.DataFrame({"word": ["abc", "abd"], "n": [3, 2]})
    model = model_of(b"abc abd " * 100, scoring.code_for(scoring.byte_pairs(words)))
    short, long, other = model.log10_probabilities([b"abc abd " * 50, b"abc abd " * 100, b"dab"])
    assert abs(long - 2 * short) > 0.02 * abs(short)  # with weights that stay, twice the text costs twice as much
    assert other == pytest.approx(model.log10_probabilities([b"dab"])[0])


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content has-sidebar'><p>Story</p></div>",
        "<article class='post category-social'><p>Story</p></article>",
        "<article class='comment'><p>Story</p></article>",
        "<div class='widget'><article><p>Story</p><div class='comments'><article>me too</article></div></article></div>",
        "<article><p>Story</p></article><div id='comments'><article>me too</article></div>",
        "<p>Story</p><div class='cookie-banner big'>We use cookies</div>",
    ],
)
def test_names_do_not_cost_a_page_its_article(page):
    assert [text for text, _, _ in html.page_blocks(page, None)[0]] == ["Story"]
