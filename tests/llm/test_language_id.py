"""Test language identification from text, with markup and URL signals for ambiguous cases."""

import pytest
from pyspark.sql import functions as F

from funnelspark.errors import DataQualityError
from funnelspark.llm.language_id import (
    extract_document_features,
    identify_languages,
    filter_by_language,
    extract_page_features,
)
from funnelspark.llm.language_model import fit_language_model
from funnelspark.llm.queries import read_corpus_table
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, make_df

# Two synthetic languages that share one word.
FIRST = "aba bab abba baab"
SECOND = "cdc dcd cddc dccd"
EITHER = "oo"
DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("aa", f"{FIRST} {EITHER}"),
        ("cc", f"{SECOND} {EITHER}"),
        (None, "x"),
        ("aa", None),
    ]
    return fit_language_model(make_df(spark, "lang string, text string", rows))


def make_html_page(text, declared_lang=None):
    attribute = f' lang="{declared_lang}"' if declared_lang else ""
    return f"<html{attribute}><script>{SECOND} '</p>'</script><!-- {FIRST} --><p>{text}&amp;</html>"


def test_classifies_held_out_documents_accurately(spark, data_dir):
    docs_df = read_corpus_table(spark, str(data_dir / "sf0.01"), "documents")
    trained_model = fit_language_model(
        docs_df.where("doc_id % 2 = 0"), training_documents=300
    )
    result_df = identify_languages(
        extract_document_features(docs_df.where("doc_id % 2 = 1"), "lang"),
        trained_model,
    )
    is_correct = F.col("accepted") & (F.col("lang") == F.col("language"))
    assert result_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.98


def test_learns_rare_language_from_imbalanced_corpus(spark):
    rows = [(n, f"{FIRST} {n}", "s", "aa") for n in range(3000)]
    rows += [(-1, SECOND, "s", "cc")] + [(-2, "привет мир", "s", "ru")] * 1500
    docs_df = make_df(spark, f"{DOCUMENT_SCHEMA}, lang string", rows)
    trained_model = fit_language_model(docs_df, training_documents=30)
    assert trained_model.languages == ["aa", "cc", "ru"]
    assert filter_by_language(docs_df, trained_model).count() == len(rows)


def test_rejects_too_many_language_labels(spark):
    training_df = make_df(
        spark, "lang string, text string", [(str(n), FIRST) for n in range(300)]
    )
    with pytest.raises(DataQualityError, match="more than 256"):
        fit_language_model(training_df)
    with pytest.raises(DataQualityError, match="more than 3"):
        fit_language_model(training_df.limit(4), training_documents=3)


def test_each_signal_resolves_ambiguous_text(spark, model):
    known = [
        ("http://www.one.aa/", make_html_page(FIRST, "aa")),
        ("http://www.two.cc/", make_html_page(SECOND, "cc")),
    ]
    known += [(f"http://site{n}.aa/", make_html_page(FIRST)) for n in range(4)]
    known += [(f"http://site{n}.cc/", make_html_page(SECOND)) for n in range(2)]
    known += [
        ("http://guests.one.aa/", make_html_page(SECOND)),
        ("http://www.abroad.aa/", make_html_page(SECOND)),
    ]
    cases = {
        "host": ("https://GUESTS.one.aa:8080/x", make_html_page(EITHER), "cc"),
        "domain": ("http://new.abroad.aa/", make_html_page(EITHER), "cc"),
        "suffix": ("http://unseen.aa/", make_html_page(EITHER), "aa"),
        "other suffix": ("http://unseen.cc/", make_html_page(EITHER), "cc"),
        "markup": (None, make_html_page(EITHER, "CC-x"), "cc"),
        "other markup": (None, make_html_page(EITHER, "aa"), "aa"),
        "text outweighs all": ("http://www.two.cc/", make_html_page(FIRST, "cc"), "aa"),
        "unknown script": (
            "http://www.one.aa/",
            make_html_page("привет мир", "aa"),
            None,
        ),
        "no letters": ("http://www.one.aa/", make_html_page("123", "aa"), None),
        "nothing": (None, None, None),
    }
    rows = [("known", *row) for row in known * 20]
    rows += [(name, *row[:2]) for name, row in cases.items()]
    pages_df = make_df(spark, "name string, url string, html string", rows)
    result_df = identify_languages(extract_page_features(pages_df), model).where(
        "name != 'known'"
    )
    assert to_multiset(result_df.select("name", "language", "accepted")) == to_multiset(
        (name, language, language is not None)
        for name, (_, _, language) in cases.items()
    )


def test_filter_drops_only_rejected_documents(spark, model):
    accepted = [
        (1, FIRST, "s"),
        (1, FIRST, "s"),
        (None, FIRST, None),
        (2, f"{FIRST} " * 50_000, ""),
    ]
    rejected = [(1, None, "s"), (None, "", None), (3, "12 34", "s"), (4, "привет", "s")]
    rejected += [(5, SECOND, "s")]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, accepted + rejected), "key", "row", "language"
    )
    assert to_multiset(filter_by_language(docs_df, model, ["aa"])) == to_multiset(
        (*row, *["mine"] * 3) for row in accepted
    )


def test_empty_tables(spark, model):
    assert filter_by_language(make_df(spark, DOCUMENT_SCHEMA, []), model).count() == 0
    empty_model = fit_language_model(make_df(spark, "lang string, text string", []))
    assert (
        filter_by_language(
            make_df(spark, DOCUMENT_SCHEMA, [(1, FIRST, "s")]), empty_model
        ).count()
        == 0
    )
