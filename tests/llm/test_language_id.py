import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caselake.llm import language_id
from caselake.llm.language_id import fit_profiles, identify_language
from caselake.llm.queries import predicted_languages
from caselake.llm.tasks import SLICE_ROWS
from caselake.plans.tables import load
from tests.builders import values
from tests.llm.corpus import collect_by_id, documents, with_clashing_columns

TRAINING_TEXTS = {
    "en": "the weather is rather nice and the children are playing in the garden with their dog",
    "es": "el tiempo es muy bueno y los niños están jugando en el jardín con su perro",
    "ru": "погода довольно хорошая и дети играют в саду со своей собакой",
}


def make_labelled_df(spark, pairs):
    return documents(spark, [{"lang": lang, "text": text} for lang, text in pairs])


def reference_vector(text, dimensions=2048):
    def encode_letter(character, position):
        packed = language_id._letter_vectors(np.array([ord(character)]), dimensions)
        return np.roll(1 - 2 * np.unpackbits(packed).astype(int), 8 * position)

    normalized = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    trigram_counts = Counter(normalized[n : n + 3] for n in range(len(normalized) - 2))
    vector = sum(
        count.bit_length()
        * encode_letter(a, 2)
        * encode_letter(b, 1)
        * encode_letter(c, 0)
        for (a, b, c), count in trigram_counts.items()
    )
    return vector / np.linalg.norm(vector)


def test_scores_match_cosine_similarity_of_reference_vectors(spark):
    profiles = fit_profiles(
        make_labelled_df(spark, [*TRAINING_TEXTS.items(), (None, "abc"), ("xx", "123")])
    )
    mixed_text = "the dog " * 20_000 + TRAINING_TEXTS["ru"] * 50
    lang_by_text = {
        "The OTHER garden!": "en",
        "12 niños, el perro": "es",
        "собака": "ru",
        mixed_text: "ru",
    }
    df = with_clashing_columns(
        documents(spark, [*lang_by_text, *lang_by_text]), "lang_pred"
    ).coalesce(1)
    for row in identify_language(df, profiles).collect():
        assert row.lang_pred == lang_by_text[row.text]
        expected = reference_vector(row.text) @ reference_vector(
            TRAINING_TEXTS[row.lang_pred]
        )
        assert row.lang_score == pytest.approx(expected)
    assert profiles.languages == ("en", "es", "ru")


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_first_language(
    spark,
):
    profiles = fit_profiles(
        make_labelled_df(spark, [("b", "same text"), ("a", "same text")])
    )
    texts = [None, "", "12 ½ !? \u0301 😀", "same text", "字"]
    rows = collect_by_id(
        identify_language(documents(spark, texts).coalesce(1), profiles)
    )
    assert [rows[n][-2:] for n in range(4)] == [("und", 0)] * 3 + [("a", 1)]
    assert rows[4].lang_pred == "a" and 0 <= rows[4].lang_score < 0.1


def test_trigrams_do_not_collide_in_full_slice_with_all_unicode_letters():
    letters = "".join(filter(str.isalpha, map(chr, range(0x110000))))
    trigrams = language_id._Trigrams.of(pa.array([*[""] * (SLICE_ROWS - 1), letters]))
    assert set(trigrams.owners) == {SLICE_ROWS - 1}
    assert (
        "".join(map(chr, trigrams.alphabet[trigrams.letters[-1, ::-1]]))
        == f"{letters[-2:]} "
    )


def test_accepts_empty_inputs_and_rejects_too_many_languages(spark):
    profiles = fit_profiles(documents(spark, []))
    predictions_df = identify_language(documents(spark, ["text", None]), profiles)
    assert values(predictions_df, "lang_pred", "lang_score") == [("und", 0)] * 2
    assert identify_language(documents(spark, []), profiles).collect() == []
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_profiles(make_labelled_df(spark, TRAINING_TEXTS.items()), max_languages=2)


def test_held_out_accuracy_on_sample_corpus(spark, medium_tables):
    predictions_df = predicted_languages(spark, medium_tables).filter("held_out")
    eval_df = predictions_df.join(load(spark, medium_tables, "documents"), "doc_id")
    assert (
        eval_df.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
        > 0.98
    )
