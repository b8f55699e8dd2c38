"""Filters against plain Python versions and on small rows made up for the tests."""

import collections
import random
import re
import sys
import time

import numpy as np
import pytest

from riskframe.llm import decontamination, html_text, near_duplicates, quality_classifier, quality_rules, secret_scan, toxicity, url_filter

WORDS = [f"w{k}" for k in range(400)]


def prose(draw, n):
    return " ".join(draw.choices(WORDS, k=n))


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, repeated_lines = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    times = collections.Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated_lines, len(covered)


def test_quality_counts_and_verdicts(spark, tmp_path):
    draw = random.Random(5)
    line = prose(draw, 12)
    texts = [None, "", " \n\t ", "é ß", f"{line}\n{line}\n\n{line} x", "a " * 9000, " ".join(["#$"] * 60), *(prose(draw, 60) for _ in range(40))]
    rows = [(k, t, "en" if k % 2 else None, "s", 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")
    got = {r["doc_id"]: r for r in quality_rules.judge_documents(docs, str(tmp_path / "q")).collect()}
    for k, text in enumerate(texts):
        row = got[k]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == plain_counts(text)
        assert row["base_failed"] == (row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"])
    assert not got[6]["kept"]
    assert all(got[k]["kept"] for k in range(7, len(texts)))
    assert quality_rules.judge_documents(docs.limit(0), str(tmp_path / "empty")).count() == 0


def test_similarity_estimates_are_unbiased():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(200):
        shingles = np.unique(rng.integers(1, 1 << 62, 80, dtype=np.uint64))
        a = rng.integers(1, 40, len(shingles))
        b = np.where(rng.random(len(shingles)) < 0.3, rng.integers(1, 40, len(shingles)), a)
        agree = (near_duplicates.signature(shingles, a) == near_duplicates.signature(shingles, b)).mean()
        errors.append(agree - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.01


def test_near_copies_share_a_class_and_one_stays(spark, tmp_path):
    draw = random.Random(8)
    texts = {}
    for group in range(6):
        base = prose(draw, 300).split()
        for copy in range(1 if group < 3 else 12):
            words = list(base)
            for _ in range(copy % 4):
                words[draw.randrange(300)] = "changed"
            texts[group * 100 + copy] = " ".join(words)
    rows = [*texts.items(), (0, texts[0]), (900, None), (901, ""), (902, ""), (None, "alone here")]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, label string")
    got = near_duplicates.document_classes(docs, str(tmp_path / "c")).collect()
    assert len(got) == len(rows)
    for row in got:
        if row["doc_id"] in texts:
            assert row["class_id"] == row["doc_id"] // 100 * 100
    kept = near_duplicates.drop_near_duplicates(docs, str(tmp_path / "d"))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == [0, 100, 200, 300, 400, 500, 900, 901, 902]
    assert near_duplicates.document_classes(docs.limit(0), str(tmp_path / "e")).count() == 0


def test_near_copies_are_found_among_texts_just_below_the_limit(spark, tmp_path):
    draw = random.Random(9)
    template = prose(draw, 400)
    texts = []
    for _ in range(40):
        shared = prose(draw, 15)
        texts += [f"{template} {shared} {prose(draw, 41)}" for _ in range(2)]
    bags = [near_duplicates.shingle_bag(text) for text in texts]
    alike = {(a, b) for b in range(80) for a in range(b) if near_duplicates.similarity(bags[a], bags[b]) >= near_duplicates.SIMILAR}
    assert alike == {(a, a + 1) for a in range(0, 80, 2)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.document_classes(docs, str(tmp_path / "c")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {k: k // 2 * 2 for k in range(80)}


@pytest.mark.parametrize("size", [4, 1000])
def test_every_pair_of_a_mixed_bucket_meets_once(spark, monkeypatch, size):
    monkeypatch.setattr(near_duplicates, "BLOCK", size)
    label = {f"t{k:02d}": "big" if k < 12 else f"c{k // 2}" for k in range(25)}
    buckets = spark.createDataFrame([(1, c, d, 9) for d, c in label.items()] + [(2, "big", "t00", 9), (2, "big", "t01", 9)], "bucket long, label string, digest string, chars long")
    blocks = {}
    for r in near_duplicates._blocks(buckets).collect():
        blocks.setdefault((r["row"], r["column"]), []).append(r)
    met = []
    for (row, column), texts in blocks.items():
        assert len({r["digest"] for r in texts}) == len(texts)
        for a in (r for r in texts if r["guest"] == column):
            met += [(a["digest"], b["digest"]) for b in texts if b["home"] == row and (b["guest"] < 0 or b["digest"] < a["digest"]) and a["label"] != b["label"]]
    assert sorted(tuple(sorted(pair)) for pair in met) == sorted((a, b) for a in label for b in label if a < b and label[a] != label[b])


def test_classes_equal_those_of_comparing_every_two_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    draw = random.Random(12)
    texts = []
    for _ in range(12):
        base = prose(draw, 120).split()
        for _ in range(draw.choice([2, 8, 25])):
            words = list(base)
            for _ in range(draw.randrange(6)):
                words[draw.randrange(120)] = draw.choice(WORDS)
            texts.append(" ".join(words))
    bags, parent = [near_duplicates.shingle_bag(t) for t in texts], list(range(len(texts)))

    def root(k):
        return k if parent[k] == k else root(parent[k])

    for b in range(len(texts)):
        for a in range(b):
            if near_duplicates.similarity(bags[a], bags[b]) >= near_duplicates.SIMILAR:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.document_classes(docs, str(tmp_path / "c")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {k: root(k) for k in range(len(texts))}


def test_texts_without_spaces_have_near_copies(spark, tmp_path):
    draw = random.Random(3)
    text = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(1500))
    texts = [text, text[:700] + "一" + text[701:], text[::-1], "x" * 1_000_000, "x" * 1_000_000 + "y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.document_classes(docs, str(tmp_path / "c")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4}


def test_items_are_found_whole_inside_long_documents(spark, tmp_path):
    draw = random.Random(2)
    items = {k: prose(draw, n) for k, n in enumerate((4, 5, 9, 40, 200))}
    inside = {k: f"{prose(draw, 3000)} {items[k].upper().replace(' ', ', ')} {prose(draw, 50)}" for k in (1, 2, 3, 4)}
    half = " ".join(items[3].split()[:20]) + " " + prose(draw, 100)
    docs = spark.createDataFrame([*inside.items(), (7, half), (8, None), (9, ""), (4, inside[4])], "doc_id long, text string")
    tests = spark.createDataFrame([*items.items(), (99, None)], "item_id long, text string")
    found = decontamination.find_contaminated(docs, tests, str(tmp_path / "f")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (2, 2), (3, 3), (4, 4), (4, 4)]
    clean = decontamination.drop_contaminated(docs, tests, str(tmp_path / "g"))
    assert sorted(r["doc_id"] for r in clean.collect()) == [7, 8, 9]


def test_short_items_and_unspaced_scripts_are_found(spark, tmp_path):
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "日本の首都はどこですか"), (3, "水的沸点")], "item_id long, text string")
    texts = ["Quiz: who wrote, Hamlet", "who wrote the play Hamlet", "問題。日本の首都はどこですか？東京です", "請問水的沸点是多少", "水的温度和沸点", "日本の食べ物"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_contaminated(docs, items, str(tmp_path / "f")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 1), (2, 2), (3, 3)]


def test_toxic_pairs_of_terms_are_learnt():
    draw = random.Random(4)
    texts, labels = [], []
    for k in range(1500):  # made up: only both words together are toxic
        insult, group = draw.random() < 0.4, draw.random() < 0.4
        texts.append(sorted(set(toxicity.buckets(" ".join([prose(draw, 12), "fool" * insult, "folk" * group, str(k)])))))
        labels.append(int(insult and group))
    model = toxicity.FactorizationMachine.fit(texts, np.array(labels), np.ones(len(texts)))
    places = model.positions()
    score = lambda text: model.score([[0, *{places[b] for b in toxicity.buckets(text) if b in places}]])[0]
    assert score("fool folk") > 0.5 > max(score("fool"), score("folk"), score(""))


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(k, "vile words" if k % 2 else f"kind words {k}", k % 2) for k in range(40)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    odd = docs.unionByName(spark.createDataFrame([(None, None, None), (1, "", 0)], docs.schema))
    model = toxicity.train(odd, labels)
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_texts(odd.drop("score"), model).collect())
    nothing = toxicity.train(docs.limit(0), labels)
    assert toxicity.score_texts(docs.limit(0), nothing, score_col="s").count() == 0


SECRET = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up for the test


def test_secrets_are_masked_and_other_runs_are_not(spark, tmp_path):
    rows = [(k, f'set api_token = "{SECRET[k:]}{SECRET[:k]}" now', "a") for k in range(12)]
    rows += [(100 + k, f"call 40{k:02d}123412341234 or see commit {SECRET[k:]}{SECRET[:k]}", "b") for k in range(12)]
    rows += [(200, None, None), (201, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs, str(tmp_path / "m"), path_col="source").collect()}
    assert len(masked) == len(rows)
    for key, text, _ in rows:
        assert masked[key] == ('set api_token = "[SECRET]" now' if key < 100 else text)
    assert secret_scan.scan_documents(docs.limit(0), str(tmp_path / "n")).count() == 0


@pytest.mark.parametrize("text, value, label", [  # all values are made up for the test
    (f"SharedAccessKey={SECRET}", SECRET, 1),
    (f"shared_secret: {SECRET}", SECRET, 1),
    (f"mail a@example.com token={SECRET}", SECRET, 1),
    (f"discard the guide, {SECRET}", SECRET, None),
    (f"commitSha = {SECRET}", SECRET, 0),
    (f"password_hash = {SECRET}", SECRET, None),
    ("password=hunter2hunter now", "hunter2hunter", 1),
    ('db_password: "p@ss-w0rd!"', "p@ss-w0rd!", 1),
])
def test_names_settle_what_a_value_is(text, value, label):
    [found] = secret_scan.find_candidates(text)
    assert (text[found["start"] :][: int(found["length"])], found["label"]) == (value, label)


@pytest.mark.parametrize("text", ["=" * 1_000_000, "a=" * 100_000, "token=" * 100_000, "x" * 1_000_000, "token = abcdefg1 " * 10_000])
def test_long_odd_texts_are_scanned_once(text):
    start = time.process_time()
    secret_scan.find_candidates(text)
    assert time.process_time() - start < 5


def test_short_words_are_no_candidates_without_a_credentials_name():
    assert not secret_scan.find_candidates("author: Katherine7 secretary=Margaret1 colour: turquoise9")


def test_quality_is_learnt_from_few_labels(spark, tmp_path):
    draw = random.Random(6)
    rows = [(k, prose(draw, 80) if k % 3 else " ".join(["$#@"] * 80), "en", f"s{k % 5}") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(120)], "doc_id long, quality int")
    scored = quality_classifier.score_documents(docs, labels, str(tmp_path / "s")).collect()
    assert np.mean([r["kept"] == (r["doc_id"] % 3 > 0) for r in scored]) > 0.98


def test_views_teach_each_other_what_few_labels_do_not(spark, tmp_path):
    """Only few sources have labels; of the others the text view tells which are bad, so their clean-looking texts go too."""
    draw = random.Random(8)
    rows = []
    for k in range(3000):
        source = k % 30
        spoilt = source % 3 == 0 and draw.random() < 0.9
        rows.append((k, " ".join(["$#@"] * 80) if spoilt else prose(draw, 80), None, f"s{source}", 0))
    odd = [(None, None, None, None, 0), (5000, "", "en", "s1", 0), (7, rows[7][1], None, "s7", 0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string, score int")
    labels = [(k, int(k % 3 > 0)) for k in range(3000) if k % 30 < 6] + [(7, None), (None, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    scored = quality_classifier.score_documents(docs, labels, str(tmp_path / "s")).collect()
    assert len(scored) == 3003 and all(0 <= r["score"] <= 1 for r in scored)
    looks_clean = {k for k, text, *_ in rows if k % 30 >= 6 and k % 3 == 0 and text[0] == "w"}
    assert len(looks_clean) > 50
    assert np.mean([not r["kept"] for r in scored if r["doc_id"] in looks_clean]) > 0.9
    assert np.mean([r["kept"] for r in scored if r["doc_id"] is not None and r["doc_id"] < 3000 and r["doc_id"] % 3]) > 0.99

    unlabelled = quality_classifier.score_documents(docs, labels.limit(0), str(tmp_path / "n")).collect()
    assert len(unlabelled) == 3003 and all(r["kept"] for r in unlabelled)
    assert quality_classifier.score_documents(docs.limit(0), labels, str(tmp_path / "e")).count() == 0


PAGE = """<html><head><title>x</title><script>var t="</p>";</script></head><body><header><h1>Site</h1></header><div id="menu"><a href=a>Home</a></div>
<div class="content"><h2>Head</h2><p>Fish &amp; chips, are good. They, too, <i>are</i>
 fine; really!</p><ul><li>One<li>Two</ul><p>Ok.</p></div><div class="sidebar"><p>Buy this, it is good, very good, really.</p></div>
<div class="comments"><p>I think, well, that this is a long comment, and it goes on.</p></div><form><p>Name</p></form><footer>c</footer>"""


@pytest.mark.parametrize("html, text", [
    (PAGE, "Head\nFish & chips, are good. They, too, are fine; really!\nOne\nTwo\nOk."),
    (PAGE.replace('<div class="content">', "<article>").replace("Ok.</p></div>", "Ok.</p></article>"), "Head\nFish & chips, are good. They, too, are fine; really!\nOne\nTwo\nOk."),
    (None, ""), ("", ""), ("just text", "just text"), ("<p>a < b", "a < b"), ("<nav>menu</nav>", ""),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


LONG = "Fish and chips, they say, are good; really good." + " And so on, and on." * 20


@pytest.mark.parametrize("html, text", [
    (f"<div class='page has-sidebar'><article><p>{LONG}</p></article><div class=sidebar><p>Buy, buy.</p></div></div>", LONG),
    (f"<main><article class='comments-open'><p>{LONG}</p></article><div class=comments><article>No, no.</article></div></main>", LONG),
    (f"<body><form><nav>Menu</nav><div><p>{LONG}</p></div></form></body>", LONG),
    (f"<div><p>First, a word.</p></div><div><p>{LONG}</p><p>{LONG}</p></div>", f"First, a word.\n{LONG}\n{LONG}"),
])
def test_articles_inside_elements_named_like_asides_are_kept(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("html", [
    "<div>a" * 100_000, "<div>" * 50_000 + "</p>" * 50_000 + "a", "<div class=sidebar>a, b" * 50_000, "<a " * 300_000, '<a ="' * 200_000,
])
def test_deep_and_broken_pages_take_time_by_their_length(html):
    start = time.process_time()
    html_text.main_text(html)
    assert time.process_time() - start < 5


def test_articles_are_found_by_their_ratios_without_any_names(spark):
    draw = random.Random(3)
    rows, wanted = [], {}
    for k in range(60):
        paragraphs = [", ".join(prose(draw, 12) for _ in range(3)) + "." for _ in range(draw.randint(3, 9))]
        menu = "".join(f"<li><a href=x>{prose(draw, 1)}</a></li>" for _ in range(12))
        rows.append((k, "u", f"<div><ul>{menu}</ul></div><div>{''.join(f'<p>{p}</p>' for p in paragraphs)}</div><div><ul>{menu}</ul></div>", 1))
        wanted[k] = "\n".join(paragraphs)
    pages = spark.createDataFrame([*rows, (None, None, None, 1), (5, "u", "", 1)], "page_id long, url string, html string, text int")
    found = html_text.extract_text(pages).collect()
    assert len(found) == 62 and all(r["n_chars"] == len(r["text"]) for r in found)
    assert sum(r["text"] == wanted.get(r["page_id"]) for r in found) == 60
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_urls_follow_rules_then_the_models(spark, tmp_path):
    good = [f"https://www.site{k}.example.net/news/{k}" for k in range(60)]
    bad = [f"http://casino-{k}.example.net/win" for k in range(20)]
    extra = ["HTTP://A.ORG/x?y", "http://b.org", "no url", None, "http://x.com/de/1"]
    pages = spark.createDataFrame(list(enumerate([*good, *bad, *extra])), "page_id long, url string")
    rules = {"org/": "block", "com/de/": "allow"}
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules, str(tmp_path / "u")).collect()}
    assert {got[k]["verdict"] for k in range(60)} == {"allow"}
    assert {got[k]["verdict"] for k in range(60, 80)} == {"block"}
    assert (got[80]["host"], got[80]["path"], got[80]["rule"], got[80]["verdict"]) == ("a.org", "/x", "org/", "block")
    assert (got[81]["path"], got[81]["rule"]) == ("", None)
    assert (got[82]["host"], got[83]["host"], got[83]["verdict"]) == ("", "", "allow")
    assert (got[84]["rule"], got[84]["verdict"]) == ("com/de/", "allow")
    assert url_filter.judge_urls(pages.limit(0), rules, str(tmp_path / "v")).count() == 0


def plain_scores(accepted, rejected, order=5):
    """Mean log ratio per character of two Witten-Bell models, in plain Python."""

    def model(lines):
        count, after = collections.Counter(), collections.defaultdict(set)
        for line in lines:
            for end in range(1, len(line) + 1):
                for n in range(1, min(end, order) + 1):
                    run = line[end - n : end]
                    count[run] += 1
                    after[run[:-1], n].add(run[-1])
        total = collections.Counter()
        for run, n in count.items():
            total[run[:-1], len(run)] += n

        def p(run):
            if not run:
                return 1 / (len(after["", 1]) + 1)
            below, kinds, n = p(run[1:]), len(after[run[:-1], len(run)]), total[run[:-1], len(run)]
            return (count[run] + kinds * below) / (n + kinds) if n + kinds else below

        return p

    good, bad = model(accepted), model(rejected)

    def score(line):
        ends = range(1, len(line) + 1)
        return np.mean([np.log(bad(line[max(0, e - order) : e]) / good(line[max(0, e - order) : e])) for e in ends])

    return {line: score(line) for line in {*accepted, *rejected}}


def test_url_scores_equal_plain_models_and_labels_decide(spark, tmp_path):
    draw = random.Random(9)
    hosts = [("".join(draw.choices("aeiou", k=6)), False) for _ in range(40)] + [("".join(draw.choices("xyzqw", k=6)), True) for _ in range(12)]
    rows = [(k, f"http://{host}.net/a?{host[:2]}#e", bad, 0) for k, (host, bad) in enumerate(hosts)]
    rows += [rows[0], (None, rows[1][1], None, 1), (99, "http://zzxqyw.net/" + "x" * 3000, None, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean, score int")
    got = url_filter.judge_urls(pages, {}, str(tmp_path / "u"), label=pages["bad"]).collect()
    assert len(got) == len(rows)
    lines = [("^" + url.removeprefix("http://") + "$", bad) for _, url, bad, _ in rows if bad is not None]
    want = plain_scores([line for line, bad in lines if not bad], [line for line, bad in lines if bad])
    for row in got:
        if row["page_id"] is not None and row["page_id"] < 99:
            url, bad = rows[row["page_id"]][1:3]
            assert row["score"] == pytest.approx(want["^" + url.removeprefix("http://") + "$"], abs=1e-9)
            assert row["verdict"] == ("block" if bad else "allow") or row["score"] == max(s for line, s in want.items() if (line, False) in lines)
    assert [r["verdict"] for r in got if r["page_id"] == 99] == ["block"]  # no label, but written like the rejected ones


def test_a_worker_keeps_few_word_hashes(monkeypatch):
    monkeypatch.setattr(near_duplicates, "_known", near_duplicates._WordHashes())
    texts = [" ".join(f"word{k}" for k in range(start, start + 50_000)) for start in range(0, 400_000, 50_000)]
    first = near_duplicates.shingle_bag(texts[0])
    held = []
    for text in texts:
        near_duplicates.shingle_bag(text)
        held.append(sum(map(sys.getsizeof, (near_duplicates._known, *near_duplicates._known, *near_duplicates._known.values()))))
    assert max(held) < 20_000_000
    assert all(map(np.array_equal, near_duplicates.shingle_bag(texts[0]), first)), "forgotten words get the same hashes again"
