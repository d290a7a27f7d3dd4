"""Tests for rank-order language profiles: agreement with brute force and held-out accuracy."""

import zlib
from collections import Counter

import regex

from dialtally.llm import language
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, sample_rows

TRAINING_SAMPLES = [
    ("en", "The weather is fine, and the children play in the garden."),
    ("en", "Where is the other one?"),
    ("de", "Das Wetter ist schön, und die Kinder spielen im Garten."),
    ("hi", "मौसम अच्छा है और बच्चे बगीचे में खेलते हैं"),
    ("twin", "मौसम अच्छा है और बच्चे बगीचे में खेलते हैं"),
]


def get_top_ngrams(texts, size):
    counts = Counter()
    for text in texts:
        words = regex.findall(r"[\p{L}\p{M}]+", text)
        line = "".join(character.lower()[0] for character in f" {' '.join(words)} ")
        counts.update(
            line[i : i + n] for n in (1, 2, 3) for i in range(len(line) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def brute_force_detect_language(text, size, doc_profile_size):
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0.0
    doc_profile = get_top_ngrams([text], doc_profile_size)
    distances = []
    for name in dict(TRAINING_SAMPLES):
        profile = get_top_ngrams(
            [sample for lang, sample in TRAINING_SAMPLES if lang == name], size
        )
        rank_diffs = [
            abs(profile.index(ngram) - rank) if ngram in profile else size
            for rank, ngram in enumerate(doc_profile)
        ]
        distances.append((sum(rank_diffs), name))
    distance, name = min(distances)
    return name, 1 - distance / (size * len(doc_profile))


def test_matches_brute_force_with_edge_case_rows(spark):
    invalid_samples = [(None, "no label"), ("xx", None), ("yy", "12 34"), ("zz", "")]
    profiles = language.learn_profiles(
        make_df(spark, "lang string, text string", TRAINING_SAMPLES + invalid_samples),
        60,
    )
    assert sorted(profiles) == ["de", "en", "hi", "twin"]
    rows = [
        *EDGE_CASE_ROWS,
        (20, "DIE KINDER"),
        (21, "the other garden"),
        (22, "बच्चे"),
        (23, "́ 1"),
    ]
    result = language.identify_languages(documents(spark, rows), profiles, 40)
    assert_same_rows(
        result,
        [(doc_id, *brute_force_detect_language(text, 60, 40)) for doc_id, text in rows],
    )
    predictions = result.where("doc_id >= 20").select("doc_id", "lang_pred")
    assert_same_rows(predictions, [(20, "de"), (21, "en"), (22, "hi"), (23, "und")])


def test_empty_training_data_profiles_or_documents(spark):
    assert language.learn_profiles(make_df(spark, "lang string, text string", [])) == {}
    docs = documents(spark, [(1, "words")])
    assert language.identify_languages(docs, {}).collect() == [(1, "und", 0.0)]
    assert language.identify_languages(docs.limit(0), {"en": [97]}).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, "text", "secret" if zlib.crc32(b"%d" % n) % 3 == 1 else "en")
        for n in range(20)
    ]
    docs = make_df(spark, "doc_id bigint, text string, lang string", rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = language.language_predictions(spark, str(tmp_path)).drop("score")
    assert_same_rows(result, [(n, lang == "secret", "en") for n, _, lang in rows])


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(sample_rows(sample_dir("sf0.01"), "documents", "doc_id", "lang"))
    held_out = (
        language.language_predictions(spark, sample_dir("sf0.01"))
        .where("held_out")
        .collect()
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.97 * len(held_out)
        > 250
    )
    assert all(0 <= row.score <= 1 for row in held_out)
