"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

The probability that a mention is abusive is the product of a term probability and a context probability. A text is
toxic if any mention is abusive (noisy-OR). The lexicon and both probabilities are learned from labelled documents.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import to_list_array, to_numpy_vector
from foldwise.llm.arrays import lengths_to_offsets, lookup_indices
from foldwise.llm.columns import (
    ColumnOrName,
    to_struct_array,
    chunked_udf,
    iter_chunk_slices,
    sanitize_text,
)
from foldwise.llm.levenshtein import MAX_TERM_LENGTH, MASK_CHARS, LexiconTrie
from foldwise.llm.training import Adam, sample_labelled_docs, sigmoid
from foldwise.llm.words import WORDS_AND_PUNCTUATION, TokenizedTexts, split_words
from foldwise.runtime import cached

# English, German, French and Spanish words that signal reported speech or address the reader.
REPORTING_WORDS = (
    "said says called calls wrote quoted quote word term insult slur "
    "sagte nannte schrieb wort dit appelé écrit mot dijo llamó escribió palabra"
).split()
ADDRESSING_WORDS = (
    "you your yourself du dich dir dein tu toi vous tú eres usted".split()
)
_DOUBLE_QUOTES = '["“”„«»]'
_SINGLE_QUOTES = "['‘’‚`]"
_FINAL_QUOTES = "[”»]"
# Characters that mask letters within a word, as in `id!ot`.
_MASK_PATTERN = f"^[{MASK_CHARS}]{{1,2}}$"

# The log-odds that a context with no cues is abusive, and each cue's prior weight before training.
_BASE_CONTEXT_LOG_ODDS = 3.0
CUE_PRIORS = {"quoted": -4.5, "reported": -1.5, "addressed": 1.0, "crowded": 0.5}
# (Abusive, harmless) pseudo-counts for a learned term, a user-supplied term and a misspelling.
_LEARNED_PRIOR = (0.1, 0.6)
_GIVEN_PRIOR = (4.0, 0.4)
_MISSPELLED_PRIOR = (0.6, 0.3)
# Log-likelihood ratio threshold for candidate terms. Across many thousands of words, lower values occur by chance.
_MIN_TERM_SIGNIFICANCE = 5.0
# A candidate stays in the lexicon only if its mentions are abusive with at least this probability.
_MIN_TERM_PROBABILITY = 0.25
_MENTIONS_SCHEMA = "array<struct<word:string,form:int,cues:int>>"


def _tokenize_lowercase(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array, np.ndarray]:
    """Return the word and punctuation tokens, their lowercase vocabulary, and each token's vocabulary index.

    A mask token maps to its concatenation with the tokens on either side, which also remain separate tokens.
    """
    tokens = split_words(texts, WORDS_AND_PUNCTUATION, wide_marks=True)
    (vocab, indices), is_attached = tokens.distinct(), tokens.joints
    mask_positions = np.flatnonzero(
        _matches_regex(vocab, _MASK_PATTERN)[indices]
        & is_attached[:-1]
        & is_attached[1:]
    )
    parts = (tokens.strings.take(mask_positions + offset) for offset in (-1, 0, 1))
    masked_words = pc.binary_join_element_wise(*parts, pa.scalar("", vocab.type))
    indices[mask_positions] = len(vocab) + np.arange(len(mask_positions))
    lowercased = pc.utf8_lower(
        pa.concat_arrays([vocab, masked_words])
    ).dictionary_encode()
    return (
        tokens,
        lowercased.dictionary,
        to_numpy_vector(lowercased.indices).astype(np.int64)[indices],
    )


def _matches_regex(strings: pa.Array, pattern: str) -> np.ndarray:
    return to_numpy_vector(pc.match_substring_regex(strings, pattern))


def _find_quotation_ends(
    tokens: TokenizedTexts, vocab: pa.Array, indices: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the index of the closing quote for each position, or the token count if the position is not quoted.

    A quote opens if it is attached to the next token and closes if it is attached to the previous one, so an
    unmatched quote, as in `a 5" nail`, does not affect later ones. A single quote between letters is an apostrophe.
    """
    is_double, is_single, is_final = (
        _matches_regex(vocab, pattern)
        for pattern in (_DOUBLE_QUOTES, _SINGLE_QUOTES, _FINAL_QUOTES)
    )
    quotes = np.flatnonzero((is_double | is_single)[indices])
    is_attached = tokens.joints
    is_double = is_double[indices[quotes]]
    is_final = is_final[indices[quotes]]
    touches_prev = is_attached[quotes]
    touches_next = is_attached[quotes + 1]
    can_open = np.where(
        is_double,
        touches_next | ~touches_prev & ~is_final,
        touches_next & ~touches_prev,
    )
    can_close = np.where(
        is_double, touches_prev | ~touches_next, touches_prev & ~touches_next
    )
    closing_indices = (
        np.flatnonzero(
            can_open[:-1] & can_close[1:] & (np.diff(tokens.owners_at(quotes)) == 0)
        )
        + 1
    )
    ends = np.full(len(quotes) + 1, len(indices))
    ends[closing_indices] = quotes[closing_indices]
    return ends[np.searchsorted(quotes, positions)]


@dataclass(frozen=True)
class MentionFinder:
    """Fuzzy-matches words against a lexicon. `ordinary` is an allowlist of words never treated as misspellings."""

    trie: LexiconTrie
    max_edits: int
    window: int
    ordinary: Sequence[str] = ()

    def find(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct mentions: `word`, `form` (2 * term index, plus 1 if misspelled) and `cues`."""
        tokens, vocab, indices = _tokenize_lowercase(texts)

        def is_in(word_list: Sequence[str]) -> np.ndarray:
            return lookup_indices(vocab, pa.array(word_list, pa.string())) >= 0

        term_ids, edits = self.trie.nearest(vocab, self.max_edits)
        is_match = (term_ids >= 0) & ~is_in(self.ordinary)
        positions = np.flatnonzero(is_match[indices])
        row_ids = tokens.owners_at(positions)
        window_start = np.maximum(positions - self.window, tokens.bounds[row_ids])
        window_end = np.minimum(positions + self.window + 1, tokens.bounds[row_ids + 1])

        def count_in_range(
            flags: np.ndarray, start: np.ndarray, end: np.ndarray
        ) -> np.ndarray:
            prefix_sums = lengths_to_offsets(flags[indices])
            return prefix_sums[end] - prefix_sums[start]

        cues = {
            "quoted": _find_quotation_ends(tokens, vocab, indices, positions)
            < window_end,
            "reported": count_in_range(is_in(REPORTING_WORDS), window_start, window_end)
            > 0,
            "addressed": count_in_range(
                is_in(ADDRESSING_WORDS), window_start, window_end
            )
            > 0,
            "crowded": count_in_range(is_match, window_start, window_end) > 1,
        }
        cue_bits = sum(cues[name] << bit for bit, name in enumerate(CUE_PRIORS))
        matches = np.stack([row_ids, indices[positions], cue_bits])
        # Deduplicate in order of appearance, because vocabulary indices depend on the other texts in the batch.
        row_ids, word_ids, cue_bits = matches[
            :, np.sort(np.unique(matches, axis=1, return_index=True)[1])
        ]
        mentions = to_struct_array(
            word=vocab.take(word_ids),
            form=2 * term_ids[word_ids] + (edits[word_ids] > 0),
            cues=cue_bits,
        )
        return to_list_array(mentions, np.bincount(row_ids, minlength=len(texts)))


def _unpack_mentions(
    mentions: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each mention's row index, form and multi-hot cue vector."""
    _, forms, cues = pc.list_flatten(mentions).flatten()
    flags = to_numpy_vector(cues)[:, None] >> np.arange(len(CUE_PRIORS)) & 1
    return (
        to_numpy_vector(pc.list_parent_indices(mentions)),
        to_numpy_vector(forms),
        flags.astype(np.float64),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model with a logit per term form, cue weights, and a background logit for texts with no mentions."""

    finder: MentionFinder
    form_logits: np.ndarray
    cue_weights: np.ndarray
    background: np.ndarray

    def judge(self, text: ColumnOrName) -> Column:
        """Return a struct of each full text's toxicity `score`, from 0 to 1, and the sorted `terms` it mentions.

        Text with no mentions, including null or empty text, gets the background probability. Repeats of a word with
        the same cues count once. Rows are scored independently, so duplicate rows get the same score and no shuffle
        is needed.
        """
        return chunked_udf(self._judge, "struct<score:double,terms:array<string>>")(
            sanitize_text(text)
        )

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        row_ids, forms, cues = _unpack_mentions(self.finder.find(texts))
        *_, p_harmless = self._chances(row_ids, forms, cues, len(texts))
        row_ids, term_ids = np.unique(np.stack([row_ids, forms // 2]), axis=1)
        terms = pa.array(self.finder.trie.terms, pa.string()).take(term_ids)
        return to_struct_array(
            score=1 - p_harmless,
            terms=to_list_array(terms, np.bincount(row_ids, minlength=len(texts))),
        )

    def _chances(
        self, row_ids: np.ndarray, forms: np.ndarray, cues: np.ndarray, num_texts: int
    ) -> tuple[np.ndarray, ...]:
        """Return each mention's term and context probabilities, and the probability that each text is harmless."""
        p_term = sigmoid(self.form_logits)[forms]
        p_context = sigmoid(_BASE_CONTEXT_LOG_ODDS + cues @ self.cue_weights)
        return (
            p_term,
            p_context,
            sigmoid(-self.background)
            * np.exp(np.bincount(row_ids, np.log1p(-p_term * p_context), num_texts)),
        )

    def _gradients(
        self,
        row_ids: np.ndarray,
        forms: np.ndarray,
        cues: np.ndarray,
        labels: np.ndarray,
    ) -> list:
        """Return the log loss gradients with respect to the form logits, cue weights and background logit."""
        p_term, p_context, p_harmless = self._chances(row_ids, forms, cues, len(labels))
        text_grad = np.where(
            labels == 1, -p_harmless / np.maximum(1 - p_harmless, 1e-12), 1.0
        )
        mention_grad = (
            text_grad[row_ids] * p_term * p_context / (1 - p_term * p_context)
        )
        form_grad = np.bincount(
            forms, mention_grad * (1 - p_term), len(self.form_logits)
        )
        return [
            form_grad,
            (mention_grad * (1 - p_context)) @ cues,
            text_grad.sum() * sigmoid(self.background),
        ]


def _select_candidate_terms(examples_df: DataFrame, max_terms: int) -> list[str]:
    """Return the words most significantly associated with toxic documents, ranked by log-likelihood ratio."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        ):
            tokens, vocab, indices = _tokenize_lowercase(chunk["text"])
            pairs = to_numpy_vector(pc.unique(tokens.owners << 32 | indices))
            word_ids, labels = (
                pairs & 0xFFFFFFFF,
                to_numpy_vector(chunk["label"])[pairs >> 32],
            )
            counts = [
                np.bincount(ids, minlength=len(vocab))
                for ids in (word_ids[labels == 1], word_ids)
            ]
            yield pa.record_batch(
                [vocab.cast(pa.string()), *counts], ["word", "toxic", "seen"]
            )

    base_rate = examples_df.agg(
        (F.count_if(F.col("label") == 1) + 1) / (F.count("*") + 2)
    ).first()[0]
    counts_df = examples_df.select("text", "label").mapInArrow(
        count_documents, "word string, toxic bigint, seen bigint"
    )
    counts_df = counts_df.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")
    )
    toxic_count = F.col("toxic")
    clean_count = F.expr("seen - toxic")
    toxic_rate = (F.col("toxic") + base_rate) / (F.col("seen") + 1)
    llr = toxic_count * F.log(toxic_rate / base_rate) + clean_count * F.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    is_term = F.col("word").rlike(r"\p{L}") & (F.length("word") <= MAX_TERM_LENGTH)
    candidates_df = counts_df.filter(
        (llr > _MIN_TERM_SIGNIFICANCE)
        & (toxic_rate > (1 + 2 * base_rate) / 3)
        & is_term
    )
    return [
        row.word
        for row in candidates_df.orderBy(llr.desc(), "word").limit(max_terms).collect()
    ]


def _fit_term_weights(
    examples_df: DataFrame,
    finder: MentionFinder,
    seed_terms: set[str],
    steps: int = 300,
) -> ToxicityModel:
    table = examples_df.select(
        "label", chunked_udf(finder.find, _MENTIONS_SCHEMA)("text").alias("mentions")
    ).toArrow()
    labels = to_numpy_vector(table["label"])
    mentions = table["mentions"].combine_chunks()
    (row_ids, forms, cues), words = _unpack_mentions(mentions), pc.list_flatten(
        mentions
    ).field("word")
    clean_match_counts = words.filter(
        (forms % 2 == 1) & (labels[row_ids] == 0)
    ).value_counts()
    allowlist = clean_match_counts.field("values").filter(
        to_numpy_vector(clean_match_counts.field("counts")) > 1
    )
    keep_mask = lookup_indices(words, allowlist) < 0
    training_data = row_ids[keep_mask], forms[keep_mask], cues[keep_mask], labels

    priors = [
        (_GIVEN_PRIOR if term in seed_terms else _LEARNED_PRIOR, _MISSPELLED_PRIOR)
        for term in finder.trie.terms
    ]
    (abusive_prior, harmless_prior), cue_priors = np.reshape(
        priors, (-1, 2)
    ).T, np.array(list(CUE_PRIORS.values()))
    logits = np.zeros(len(abusive_prior))
    weights = cue_priors.copy()
    background = np.array([-3.0])
    model = ToxicityModel(
        replace(finder, ordinary=sorted(allowlist.to_pylist())),
        logits,
        weights,
        background,
    )
    optimiser = Adam([logits, weights, background], rate=0.1)
    for _ in range(steps):
        prior_grads = [
            (abusive_prior + harmless_prior) * sigmoid(logits) - abusive_prior,
            weights - cue_priors,
            sigmoid(background) - 0.05,
        ]
        optimiser.step(
            [
                loss_grad + prior_grad
                for loss_grad, prior_grad in zip(
                    model._gradients(*training_data), prior_grads
                )
            ]
        )
    return model


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    terms: Sequence[str] = (),
    text: str = "text",
    max_examples: int = 30_000,
    max_terms: int = 2000,
    max_edits: int = 2,
    window: int = 8,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents listed in `labels` (`doc_id`, `label`; 1 is toxic).

    The lexicon contains the single-word seed `terms`, plus any of up to `max_terms` learned candidates that explain
    toxic texts the other terms do not. Fuzzy matching allows one edit if the word or the term has at least four
    letters and two edits from nine letters, capped at `max_edits`. An adjacent transposition counts as one edit, as
    does a letter masked by a character such as `*`. From four letters on, two substitutions are allowed if both are
    digits or mask characters. Cues are detected within `window` word or punctuation tokens on either side.

    Null ids, null labels and extra columns are ignored. With no training examples, only the seed terms are used.
    """
    seed_terms = {term.lower() for term in terms}
    with cached(
        sample_labelled_docs(docs, labels, max_examples, text=sanitize_text(text))
    ) as examples_df:
        candidates = LexiconTrie(
            [*seed_terms, *_select_candidate_terms(examples_df, max_terms)]
        )
        screening_model = _fit_term_weights(
            examples_df, MentionFinder(candidates, 0, window), seed_terms
        )
        term_probs = sigmoid(screening_model.form_logits[::2])
        lexicon = seed_terms | {
            term
            for term, prob in zip(candidates.terms, term_probs)
            if prob >= _MIN_TERM_PROBABILITY
        }
        return _fit_term_weights(
            examples_df,
            MentionFinder(LexiconTrie(lexicon), max_edits, window),
            seed_terms,
        )
