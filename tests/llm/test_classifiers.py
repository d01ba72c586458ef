"""Classifiers on held-out rows, most of them made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gearwise.llm.language import ByteNetwork, identify_language, train_network
from gearwise.llm.layouts import made_up_pages
from gearwise.llm.main_text import BlockLabeller, blocks, extract_all, features, main_text, stack, train_labeller
from gearwise.llm.queries import toxicity_scores
from gearwise.llm.toxicity import FuzzyTrie, Matcher, toxicity_score, train_toxicity


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_trie_matches_brute_force():
    draw, terms = np.random.default_rng(1), ["scum", "idiot", "moron", "worthless", "disgustingness"]
    allowed = {t: 0 if len(t) < 5 else 1 if len(t) < 12 else 2 for t in terms}
    trie = FuzzyTrie(terms)
    for _ in range(4000):
        word = list(draw.choice(terms))
        for _ in range(draw.integers(0, 4)):
            at = draw.integers(0, len(word) + 1)
            word[at:at + draw.integers(0, 2)] = draw.choice(list("aeiorst"), draw.integers(0, 2)).tolist()
        word = "".join(word)
        near = [(edits(word, t), t) for t in terms if edits(word, t) <= allowed[t]]
        assert trie.match(word) == (min(near)[::-1] if near else None)


def test_quotation_counts_less_than_abuse():
    matcher = Matcher(["idiot"])
    abuse, disguised = matcher.feature("you are an idiot and I mean it"), matcher.feature("you are an id1ot, really")
    quoted = [matcher.feature(t) for t in ('they wrote "you idiot" on the wall', "the word idiot is of Greek origin")]
    assert abuse == disguised > max(quoted) > matcher.feature("") == matcher.feature(None) == 0


def test_toxicity_on_held_out_documents(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity_scores(spark, sf_dir).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.93
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_without_labels(spark):
    none = train_toxicity(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    texts = spark.createDataFrame([("a",), (None,), ("",)], "text string")
    assert all(r.s < 0.5 for r in texts.select(toxicity_score(none, F.col("text")).alias("s")).collect())


def test_ordinary_look_alikes_are_exceptions(spark):
    """Made-up texts: "moran" is a name there, but other near spellings of the insult still count."""
    draw = np.random.default_rng(3)
    clean = [" ".join(draw.choice(["tree", "road", "Moran", "lamp", "door"], 12)) for _ in range(60)]
    toxic = [" ".join(draw.choice(["tree", "road", "lamp", "door"], 8)) + f" moron {w}" for w in draw.choice(["tree", "door"], 40)]
    rows = [(i, text, int(i >= 60)) for i, text in enumerate(clean + toxic)]
    model = train_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert model.terms == ["moron"] and model.ordinary == {"moran"}
    asked = spark.createDataFrame([("a morron, you",), ("a m0ron, you",), ("Moran took the road",)], "text string")
    assert [r.s > 0.5 for r in asked.select(toxicity_score(model, F.col("text")).alias("s")).collect()] == [True, True, False]


def test_labels_in_a_table_of_their_own(spark):
    """Made-up texts: only labelled ones count, and an id that repeats counts each time, as in one joined table."""
    draw = np.random.default_rng(4)
    rows = [(i, " ".join([*draw.choice(["tree", "road", "lamp", "door"], 8), "moran" if i % 3 else "moron", str(draw.choice(["tree", "door"]))]))
            for i in range(150)] + [(5, "a moran"), (None, "moren")]
    docs = spark.createDataFrame([*rows, *((i, "moren " * 9) for i in range(500, 600))], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)] + [(7, 0)], "doc_id int, toxic int")
    apart, joined = train_toxicity(docs, labels=labels), train_toxicity(docs.join(labels, "doc_id"))
    assert apart.terms == joined.terms == ["moron"] and apart.ordinary == joined.ordinary == {"moran"}
    assert np.allclose(apart.weights, joined.weights)


def test_network_gradients():
    network, draw = ByteNetwork(["a", "b"]), np.random.default_rng(2)
    network.weights = {k: w.astype(float) for k, w in network.weights.items()}
    x, y = draw.integers(97, 110, (3, 512)).astype(np.uint8), np.array([0, 1, 1])

    def loss():
        from gearwise.llm.language import probabilities
        return -np.log(probabilities(network, network.tables(), x)[np.arange(3), y]).mean()

    found = network.gradients(x, y)
    for name in ("out", "bias", "filter3", "bytes"):
        at = np.unravel_index(np.abs(found[name]).argmax(), found[name].shape)
        network.weights[name][at] += 1e-3
        more = loss()
        network.weights[name][at] -= 2e-3
        assert (more - loss()) / 2e-3 == pytest.approx(found[name][at], rel=0.05)
        network.weights[name][at] += 1e-3


def test_languages_on_held_out_texts(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    network = train_network(docs.where("doc_id % 4 != 2"))
    rows = identify_language(docs.where("doc_id % 4 = 2"), network).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.93
    odd = spark.createDataFrame([(None, "x"), ("", "x"), ("12 %%", "x"), ("the " * 9000, "x")], "text string, score string")
    assert [r.lang_pred for r in identify_language(odd, network).collect()] == ["und", "und", "und", "en"]
    assert [r.lang_pred for r in identify_language(odd, None).collect()] == ["und"] * 4


def test_labeller_gradients():
    model, draw = BlockLabeller(), np.random.default_rng(3)
    pages = [draw.normal(size=(n, len(model.weights["in_on"]))) for n in (4, 2)]
    x, sizes = stack(pages)
    x, y = x.astype(float), (draw.random((4, 2)) < 0.5).astype(float)

    def loss():
        z, real = model.logits(x, sizes)[0], np.arange(4)[:, None] < sizes
        return ((np.logaddexp(0, z) - y * z) * real).sum() / real.sum()

    for name, gradient in model.gradients(x, sizes, y).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        model.weights[name][at] += 1e-5
        more = loss()
        model.weights[name][at] -= 2e-5
        assert (more - loss()) / 2e-5 == pytest.approx(gradient[at], rel=1e-3)
        model.weights[name][at] += 1e-5


def test_article_blocks_of_unseen_layouts(spark):
    model = train_labeller(made_up_pages(500))
    right = total = 0
    for page, labels in made_up_pages(100, seed=77):
        found = blocks(page)
        assert len(found) == len(labels)
        z, _ = model.logits(*stack([features(found)]))
        right, total = right + ((z[:, 0] > 0) == labels).sum(), total + len(labels)
    assert right / total > 0.97
    # a made-up page
    page = ("<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>A &lt; B</h1><p>One\n two&nbsp;"
            "<b>three</b>.<p>Next line here.</article><script>var a = '<p>no</p>';</script><footer>&copy; us</footer>")
    assert extract_all(model, [page, None, "", "<!-- open"]) == ["A < B\nOne two three.\nNext line here.", "", "", ""]
    rows = spark.createDataFrame([(page,), (None,)], "html string").select(main_text(model, F.col("html")).alias("t")).collect()
    assert [r.t for r in rows] == ["A < B\nOne two three.\nNext line here.", ""]
