"""Spelling variants against a plain comparison of every two words."""

import collections
import itertools
import random
import re

from riskframe.llm import spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_groups(texts):
    found = collections.Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            found["".join(c.lower() if c.isascii() else c for c in run)] += 1
    words = {w: n for w, n in found.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if v != w and one_apart(v, w)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def groups(spark, texts, folder):
    docs = spark.createDataFrame([(t, 0, "x") for t in texts], "text string, n int, word string")
    rows = spelling_variants.group_variants(docs, str(folder)).collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


def test_same_groups_as_comparing_every_two_words(spark, tmp_path):
    draw = random.Random(3)
    stems = ["".join(draw.choices("aeilnrstéßÿ", k=draw.randint(5, 9))) for _ in range(25)]
    words = []
    for stem in stems:
        words += [stem] * draw.choice([6, 30, 200])
        for _ in range(6):
            k = draw.randrange(len(stem))
            other = draw.choice([stem[:k] + stem[k + 1 :], stem[:k] + "o" + stem[k:], stem[:k] + "u" + stem[k + 1 :]])
            words += [other] * draw.choice([4, 5, 9])
    draw.shuffle(words)
    texts = [" ".join(words[k::20]) for k in range(20)]
    found = groups(spark, texts, tmp_path / "groups")
    assert found == plain_groups(texts)
    assert any(form for form, *_ in found.values())


def test_chains_end_at_one_root_and_ties_take_the_first_word(spark, tmp_path):
    counts = {"planet": 5, "planets": 24, "planetse": 125, "planetsen": 625, "garden": 5, "gardena": 30, "gardene": 30, "Äpfeln": 6, "äpfeln": 30}
    texts = [" ".join([w] * n) for w, n in counts.items()] + ["PLANETS-short" * 2, None, "", " 12 ?", "long" * 200_000]
    found = groups(spark, texts, tmp_path / "chains")
    assert found == plain_groups(texts)
    assert found["planet"][:2] == ("planets", "planetsen")
    assert found["garden"][0] == "gardena"
    assert found["Äpfeln"][0] == "äpfeln"


def test_signatures_join_all_near_words():
    parts = [set(spelling_variants.LETTERS[k :: spelling_variants.PARTS]) for k in range(spelling_variants.PARTS)]
    assert set.union(*parts) == set(spelling_variants.LETTERS)
    assert sum(map(len, parts)) == len(set(spelling_variants.LETTERS))
    for a, b in itertools.combinations(["stream", "steam", "strean", "master"], 2):
        alike = any(
            [c for c in a if c not in one | other] == [c for c in b if c not in one | other] for one, other in itertools.combinations(parts, 2)
        )
        assert alike or not one_apart(a, b)


def test_no_texts_no_words(spark, tmp_path):
    assert groups(spark, [], tmp_path / "none") == {}
    assert groups(spark, [None, "", "few words here"], tmp_path / "few") == {}
