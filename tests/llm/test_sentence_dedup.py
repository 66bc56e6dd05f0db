import random
import re
import string
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

from reviewtally.llm.arrays import range_hashes
from reviewtally.llm.sentence_dedup import (
    SpanConfig,
    remove_repeated_sentences,
    dedup_corpus_sentences,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    sort_distinct_documents,
    generate_text,
)
from tests.support import to_multiset

SENTENCE_PATTERN = re.compile(
    r"""(\S.*?(?:(?<=[。！？])|(?:(?<=[.!?])|(?<=[.!?]["')\]]))(?=\s)|(?=\s*(?:[\r\n]|\Z))))\s*""",
    re.A,
)
WORD_PATTERN = re.compile(r"\S+", re.A)


def n_bytes(text: str | None) -> int:
    return len((text or "").encode())


def hash_word(word: str) -> int:
    return int(
        range_hashes(
            np.frombuffer(word.encode(), np.uint8),
            np.array([0]),
            np.array([n_bytes(word)]),
        )[0]
    )


def get_sentence_and_clause_ranges(text: str, config: SpanConfig):
    """Yield the list of sentence ranges, then a list of clause ranges for each run-on sentence."""
    sentences = [match.span() for match in SENTENCE_PATTERN.finditer(text)]
    yield sentences
    for start, end in sentences:
        words = list(WORD_PATTERN.finditer(text, start, end))
        if len(words) > config.run_on_words:
            hashes, boundaries = [hash_word(word[0]) for word in words], {start, end}
            for window_start in range(len(words) - config.clause_words + 1):
                window = range(window_start, window_start + config.clause_words)
                boundaries |= {
                    words[i].start()
                    for i in window
                    if hashes[i] == min(hashes[j] for j in window)
                }
            yield list(pairwise(sorted(boundaries)))


def iter_candidate_spans(
    text: str, segments: list[tuple[int, int]], config: SpanConfig
):
    for i, (span_start, _) in enumerate(segments):
        span, has_yielded = (), False
        for start, end in segments[i : i + config.long_bytes + config.sentences]:
            span += (text[start:end].rstrip(string.whitespace),)
            span_bytes = n_bytes("".join(span))
            meets_minimums = (
                len(span) >= config.sentences and span_bytes >= config.min_bytes
            )
            if meets_minimums or (span_bytes >= config.long_bytes and not has_yielded):
                yield span, range(span_start, end)
                has_yielded = True
            if meets_minimums:
                break


def brute_force_sentence_dedup(documents, config: SpanConfig) -> dict:
    seen, deduped_texts = set(), {}
    for doc_id, text in sort_distinct_documents(documents):
        duplicate_offsets = set()
        for segments in get_sentence_and_clause_ranges(text or "", config):
            for span, offsets in iter_candidate_spans(text, segments, config):
                duplicate_offsets.update(offsets if span in seen else ())
                seen.add(span)
        deduped_texts[doc_id, text] = text and "".join(
            char for i, char in enumerate(text) if i not in duplicate_offsets
        )
    return deduped_texts


def test_result_matches_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        "Yes.",
        "No!",
        '"Really?"',
        "好。",
        "no stop",
        "v1.2 is out.",
        generate_text(1, 5),
        generate_text(2, 30, 30),
    ]
    separators = [" ", " ", "\n", " \r\n\t", ""]
    random_texts = [
        "".join(
            rng.choice(separators) + rng.choice(fragments)
            for _ in range(rng.randrange(14))
        )
        for _ in range(150)
    ]
    documents = [*EDGE_CASE_DOCUMENTS, *enumerate(random_texts)]
    config = SpanConfig(min_bytes=20)
    deduped_texts = brute_force_sentence_dedup(documents, config)
    expected = [
        (n, deduped_texts[n, text], n_bytes(text) - n_bytes(deduped_texts[n, text]))
        for n, text in documents
    ]
    assert sum(n_removed > 0 for _, _, n_removed in expected) > 50
    assert to_multiset(
        remove_repeated_sentences(make_corpus_df(spark, documents), config).drop(
            "spans"
        )
    ) == to_multiset(expected)


def test_keeps_first_occurrence_and_drops_emptied_documents(spark):
    passage = generate_text(1, 56)
    long_sentences = generate_text(2, 60, 30)
    short_sentences = "Yes. No. Yes."
    texts = [
        f"{passage} {long_sentences}",
        f"Mine. {passage}\nMine too.",
        f" {passage}",
        f"Lead-in {long_sentences}",
    ]
    docs_df = make_corpus_df(
        spark, enumerate([*texts, short_sentences, short_sentences, None])
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    deduped_df = dedup_corpus_sentences(docs_df)
    expected_texts = {
        0: texts[0],
        1: "Mine. Mine too.",
        3: texts[3].split(". ")[0] + ". ",
        4: short_sentences,
        5: short_sentences,
        6: None,
    }
    assert deduped_df.dtypes == docs_df.dtypes
    expected = ((n, text, text and len(text)) for n, text in expected_texts.items())
    assert to_multiset(deduped_df.select("doc_id", "text", "n_chars")) == to_multiset(
        expected
    )


def test_removes_unpunctuated_duplicate_passage_at_any_offset(spark):
    def generate_unpunctuated_text(seed: int, n_words: int) -> str:
        return generate_text(seed, n_words).replace(".", "")

    passages = [generate_unpunctuated_text(n, 51) for n in range(20)]
    contexts = [
        (
            generate_unpunctuated_text(100 + n, n + 1),
            generate_unpunctuated_text(200 + n, 60 - n),
        )
        for n in range(60)
    ]
    texts = [
        f"{prefix} {passages[n % 20]} {suffix}"
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    documents = list(
        enumerate(
            [
                *texts,
                f"好。{'buy now ' * 300}\n{generate_unpunctuated_text(300, 70)}",
                generate_unpunctuated_text(301, 500),
            ]
        )
    )
    actual = dict(
        remove_repeated_sentences(make_corpus_df(spark, documents))
        .select("doc_id", "text")
        .collect()
    )

    assert actual == {
        n: text
        for (n, _), text in brute_force_sentence_dedup(documents, SpanConfig()).items()
    }
    assert all(actual[n] == documents[n][1] for n in (*range(20), 61))
    for n, (prefix, suffix) in list(enumerate(contexts))[20:]:
        assert actual[n].startswith(prefix) and actual[n].endswith(suffix)
        assert len(texts[n].split()) - len(actual[n].split()) >= 30
    assert actual[60].count("buy") <= 2


def test_removes_long_duplicate_that_starts_and_ends_mid_sentence(spark):
    documents, expected = [], []
    for n_words in range(49, 80):
        passage = generate_text(n_words, n_words, (n_words + 1) // 2).removesuffix(".")
        for copy_index, separator in enumerate((" ", " ", " \t")):
            doc_id = 3 * n_words + copy_index
            prefix = f"Été{copy_index} "
            suffix = f"end{copy_index}."
            text = f"{prefix}{passage.replace(' ', separator)} {suffix}"
            documents += [(doc_id, text)] * 2
            expected += [
                (doc_id, prefix + suffix if copy_index and n_words > 50 else text)
            ] * 2
    assert to_multiset(
        remove_repeated_sentences(make_corpus_df(spark, documents)).select(
            "doc_id", "text"
        )
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_sentences(make_corpus_df(spark, [])).collect() == []
