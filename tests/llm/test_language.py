"""Language models of small and of heavily repeated languages."""

import random

from railfeed.llm.language import fit_text_model, identify_languages


def test_rare_languages_get_a_model_and_unknown_scripts_none(spark):
    # made-up languages: each has its own letters; "aa" is nearly all of the table
    rng = random.Random(7)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(text("abcdef"), "aa") for _ in range(1500)] + [("fade " * 60, "aa")] * 1500
    rows += [(text("uvwxyz"), "bb-XX") for _ in range(8)] + [(text("жзийкл"), None)]
    docs = spark.createDataFrame(
        [(i, t, tag, None) for i, (t, tag) in enumerate(rows)], "doc_id long, text string, declared string, host string"
    )
    model = fit_text_model(docs, sample_texts=200)
    assert model.languages == ("aa", "bb")
    found = {r.doc_id: r.language for r in identify_languages(docs, model).where("doc_id >= 3000").collect()}
    assert found == {**dict.fromkeys(range(3000, 3008), "bb"), 3008: "und"}


def test_copies_of_a_text_count_once_in_the_language_sample(spark):
    rows = [("abc abd abe " * 9, "aa")] * 3000 + [(f"{'xyz xyw ' * 9}{'v' * k}", "aa") for k in range(9)]
    docs = spark.createDataFrame(rows, "text string, declared string")
    once = fit_text_model(docs.distinct())
    assert (fit_text_model(docs).cells == once.cells).all()


def test_languages_without_a_model_keep_their_texts(spark):
    # made-up languages: "aa" with many texts, "bb" with two, in letters of its own
    rng = random.Random(7)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(4))
    rows = [(k, " ".join(rng.choice(["bead", "cade", "deca", "abed"]) for _ in range(40)), "aa", "one.example") for k in range(30)]
    rows += [(k, " ".join(word("жщюъэ") for _ in range(40)), "bb", None) for k in (30, 31)]
    rows += [(32, "1234 ?!", "bb", None), (33, None, "bb", None), (34, " ".join(word("жщюъэ") for _ in range(40)), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string")
    found = {r.doc_id: (r.language, r.accepted) for r in identify_languages(docs, fit_text_model(docs)).collect()}
    assert {found[k] for k in range(30)} == {("aa", True)}
    assert found[30] == found[31] == ("bb", True)
    assert found[32] == found[33] == found[34] == ("und", False)
    assert fit_text_model(docs, min_texts=1, max_languages=1).languages == ("aa",)


def test_hosts_and_declarations_decide_unclear_texts(spark):
    # made-up languages that share their letters; short texts tell little by themselves
    rng = random.Random(9)
    text = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(4)) for _ in range(n))
    rows = [(k, text("abcdef", 40), "aa", "www.one.aa") for k in range(40)]
    rows += [(k, text("abcdeg", 40), "bb", "www.two.bb") for k in range(40, 80)]
    rows += [(80, "abc", None, "www.one.aa"), (81, "abc", None, "www.two.bb"), (82, "abc", "aa", None), (83, "abc", "bb", None),
             (84, "abc", None, "new.aa"), (85, "abc", None, "new.bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string")
    found = {r.doc_id: r.language for r in identify_languages(docs, fit_text_model(docs)).collect()}
    assert [found[k] for k in range(80, 86)] == ["aa", "bb"] * 3
