import re
import zlib

import pytest
import zstandard

from tablegate.llm import language, queries
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    with_conflicting_columns,
    documents,
    random_text,
)
from tests.support import assert_same_rows, create_df, records

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TO_GREEK = str.maketrans("bdfgklmnprstvzaeiou", "βδφγκλμνπρστωζαειου")


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [(n, random_text(80, n), "la") for n in range(100, 400)]
    rows += [(n, random_text(80, n).translate(TO_GREEK), "el") for n in range(400, 700)]
    rows += [
        (1, None, "xx"),
        (2, "123", "xx"),
        (3, random_text(80, 3), None),
        (None, "bada", "la"),
    ]
    return language.train_dictionaries(create_df(spark, rows, LABELLED_SCHEMA))


def detect_languages_by_doc(spark, rows, dictionaries) -> dict:
    result_df = language.identify_language(documents(spark, rows), dictionaries)
    return {row.doc_id: row for row in result_df.collect()}


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(spark, usual_dir):
    labels = {row["doc_id"]: row["lang"] for row in records(usual_dir, "documents")}
    rows = queries.document_languages(spark, usual_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)


def test_predictions_and_scores_are_derived_from_compressed_sizes(spark, dictionaries):
    def compressed_size(text: str, dict_bytes: bytes) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(
            dict_bytes, zstandard.DICT_TYPE_RAWCONTENT
        )
        normalised = " ".join(
            re.sub(r"[!-@\[-`{-~]", "", text.lower()).split()
        ).encode()
        chunks = re.findall(b"(?s).{1,2048}", normalised)
        return sum(
            len(zstandard.ZstdCompressor(6, zstd_dict).compress(chunk))
            for chunk in chunks
        )

    texts = [
        f"{random_text(n * 9, n).title()}, 7! {random_text(99, n).translate(TO_GREEK)}"
        for n in range(60)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        (best_size, lang), (second_size, _) = sorted(
            (compressed_size(text, dict_bytes), code)
            for code, dict_bytes in dictionaries.items()
        )
        expected.append(
            (
                doc_id,
                lang,
                1 - best_size / second_size,
                1 - best_size / second_size < 0.01,
            )
        )
    result_df = language.identify_language(
        documents(spark, enumerate(texts)), dictionaries
    )
    assert_same_rows(result_df.drop("text"), expected)


def test_training_ignores_rows_without_label_or_letters(spark, dictionaries):
    assert list(dictionaries) == ["el", "la"]
    assert language.train_dictionaries(create_df(spark, [], LABELLED_SCHEMA)) == {}


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    labelled_df = create_df(
        spark, [(n, random_text(300, n), "la") for n in range(50)], LABELLED_SCHEMA
    )
    first, second = (
        language.train_dictionaries(labelled_df.repartition(n), 5) for n in (1, 4)
    )
    assert first == second and 800 < len(first["la"]) < 1_000


def test_prediction_uses_full_text_and_rejects_unknown_script(spark, dictionaries):
    mostly_greek = (
        random_text(2_000, 1) + " " + random_text(20_000, 2).translate(TO_GREEK)
    )
    rows = [
        (1, mostly_greek),
        (2, random_text(50, 3).upper() + "!!!"),
        (3, "漢字仮名交じり文" * 5),
    ]
    predictions = detect_languages_by_doc(spark, rows, dictionaries)
    assert [
        predictions[n].lang_pred for n in (1, 2) if not predictions[n].rejected
    ] == ["el", "la"]
    assert (
        predictions[3].lang_pred,
        predictions[3].score,
        predictions[3].rejected,
    ) == ("el", 0.0, True)


def test_single_language_is_scored_against_no_dictionary_baseline(spark, dictionaries):
    predictions = detect_languages_by_doc(
        spark,
        [(1, random_text(50, 1)), (2, "漢字仮名交じり文")],
        {"la": dictionaries["la"]},
    )
    assert (predictions[1].rejected, predictions[2].rejected) == (False, True)


def test_edge_case_documents(spark, dictionaries):
    result_df = language.identify_language(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS)), dictionaries
    )
    assert_columns_preserved(result_df, "score")
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_DOCS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter
        assert has_letter or (row.score, row.rejected) == (0.0, True)


def test_empty_input_and_no_dictionaries(spark, dictionaries):
    assert detect_languages_by_doc(spark, [], dictionaries) == {}
    assert detect_languages_by_doc(spark, [(1, "words")], {})[1].lang_pred == "und"
