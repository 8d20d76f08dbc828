from carelens.operators import chunking as ch
from carelens.operators.stemming import stem, with_terms


def test_grammar_rules():
    assert ch.grammar_iob(["DT", "JJ", "NN", "VBD", "PRP$", "NN"]) == ["B-NP", "I-NP", "I-NP", "O", "B-NP", "I-NP"]
    assert ch.grammar_iob(["PRP$", "JJ", "VBZ"]) == ["O", "O", "O"]
    assert ch.grammar_iob(["NNP", "NNP", "VBZ", "NN", "NN"]) == ["B-NP", "I-NP", "O", "B-NP", "I-NP"]
    assert ch.grammar_iob(["JJ", "NNS"]) == ["B-NP", "I-NP"]


def test_stems_of_each_step():
    cases = {"caresses": "caress", "ponies": "poni", "ties": "ti", "cats": "cat", "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled",
             "motoring": "motor", "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop", "falling": "fall",
             "hissing": "hiss", "fizzed": "fizz", "failing": "fail", "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat",
             "conditional": "condit", "valenci": "valenc", "digitizer": "digit", "conformabli": "conform", "radicalli": "radic", "vietnamization": "vietnam",
             "predication": "predic", "operator": "oper", "hopefulness": "hope", "callousness": "callous", "formaliti": "formal", "sensibiliti": "sensibl",
             "triplicate": "triplic", "formative": "form", "electrical": "electr", "goodness": "good", "revival": "reviv", "allowance": "allow",
             "adjustable": "adjust", "replacement": "replac", "adoption": "adopt", "homologou": "homolog", "effective": "effect", "probate": "probat",
             "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll", "services": "servic", "is": "is", "don't": "don't", "über": "über"}
    assert {w: stem(w) for w in cases} == cases


def test_terms_come_from_the_most_used_entry(spark):
    lexicon = spark.createDataFrame([("servic", "NN", "service", 5), ("servic", "NN", "service", 5), ("servic", "VB", "serve", 4), ("run", "NN", None, 9),
                                     ("run", "VB", "run!", 9)], "word string, tag string, lemma string, n_uses long")
    words = spark.createDataFrame([("services",), ("running",), ("bill",)], "word string")
    assert {r.word: (r.stem, r.term) for r in with_terms(words, lexicon).collect()} == {
        "services": ("servic", "service"), "running": ("run", "run"), "bill": ("bill", "bill")}


def test_runs_of_tags(spark):
    tagged = [(1, 0, i, w, t) for i, (w, t) in enumerate(zip("the bill was late my last".split(), "DT NN VBD JJ PRP$ JJ".split()))] + [(1, 1, 0, "slow", "JJ"), (1, 1, 1, "cc", "nn")]
    got = ch.tag_run_phrases(spark.createDataFrame(tagged, "survey_id long, sent_idx int, word_idx int, word string, tag string")).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 0, 2, "the bill"), (1, 0, 3, 3, "late my last"), (1, 1, 0, 1, "slow")]


def test_chunk_scores_of_known_phrases(spark):
    # Made-up labels: gold phrases 0-1, 3-3 and 4-4; predicted 0-1 and 3-4.
    gold, predicted = "B-NP I-NP O B-NP B-NP".split(), "I-NP I-NP O B-NP I-NP".split()
    rows = [(7, i, f"w{i}", g, p) for i, (g, p) in enumerate(zip(gold, predicted))]
    frame = spark.createDataFrame(rows, "sent_id long, word_idx int, word string, iob string, iob_pred string")
    got = ch.chunk_metrics(frame, sentence=["sent_id"]).first()
    assert (got.n_words, got.n_gold, got.n_predicted, got.n_correct) == (5, 3, 2, 1)
    assert (got.tag_accuracy, got.precision, got.recall, round(got.f_score, 9)) == (0.6, 0.5, 1 / 3, 0.4)
    assert tuple(ch.chunk_metrics(frame.limit(0), sentence=["sent_id"]).first()) == (0, 0, 0, 0, None, None, None, None)


def test_features_and_phrases(spark):
    # Made-up tagged sentence: "the big bill was late and the fee"
    rows = [(1, 0, i, w, t) for i, (w, t) in enumerate(
        [("the", "DT"), ("big", "JJ"), ("bill", "NN"), ("was", "VBD"), ("late", "JJ"), ("and", "CC"),
         ("the", "DT"), ("fee", "NN")])]
    df = spark.createDataFrame(rows, "survey_id long, sent_idx int, word_idx int, word string, tag string")
    feats = {r.word_idx: r for r in ch.token_features(df).collect()}
    assert feats[0].prevpos == "<START>" and feats[7].nextpos == "<END>"
    assert feats[3].tags_since_dt == "JJ+NN" and feats[6].tags_since_dt == "CC+JJ+NN+VBD"
    assert feats[7].tags_since_dt == ""
    chunks = ch.grammar_chunks(df)
    phrases = sorted((r.start, r.phrase) for r in ch.iob_phrases(chunks).collect())
    assert phrases == [(0, "the big bill"), (6, "the fee")]
    lexicon = spark.createDataFrame([], "word string, tag string, lemma string, n_uses long")
    norm = sorted(r.normalized for r in ch.normalize_phrases(ch.iob_phrases(chunks), lexicon).collect())
    assert norm == ["big bill", "fee"]
