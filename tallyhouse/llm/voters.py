"""Lexicon and regex labeling functions (LFs) for toxicity, and the term matching they use.

A term is a lowercase word, or a word prefix followed by ``*``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import blocks
from tallyhouse.llm.blocks import TextBlock

# Prefix lengths considered, in addition to whole words, when learning terms.
STEM_LENGTHS = 5, 7


class LabelingFunction(NamedTuple):
    """A rule that fires if the lowercased text has one of ``terms`` or matches the RE2 ``pattern``.

    When it fires it votes toxic or non-toxic, according to ``toxic``. Otherwise it abstains.
    """

    name: str
    terms: Sequence[str] = ()
    pattern: str | None = None
    toxic: bool = True


# Common indicators of abuse, and of civil or factual writing, in English.
ENGLISH_LABELING_FUNCTIONS = (
    LabelingFunction(
        "dull_wits",
        "idiot* moron* imbecil* stupid dumb dimwit* halfwit* cretin*".split(),
    ),
    LabelingFunction(
        "contempt",
        "loser* pathetic worthless useless despicable disgusting clown".split(),
    ),
    LabelingFunction(
        "dehumanising", "scum scumbag* vermin trash filth subhuman* degenerates".split()
    ),
    LabelingFunction(
        "profanity", "fuck* shit shitty bullshit asshole* bastard* bitch* cunt*".split()
    ),
    LabelingFunction(
        "threat", pattern=r"\b(kill|hurt|beat|stab|shoot) (you|yourself)\b"
    ),
    LabelingFunction(
        "silencing", pattern=r"\b(shut up|get lost|go to hell|drop dead|screw you)\b"
    ),
    LabelingFunction(
        "hatred", pattern=r"\b(i hate you|you suck|nobody (likes|wants) you)\b"
    ),
    LabelingFunction(
        "masked_swearing", pattern=r"\b(f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)"
    ),
    LabelingFunction(
        "courtesy", "please thanks thank appreciat* sorry welcome".split(), toxic=False
    ),
    LabelingFunction(
        "citation",
        pattern=r"\b(according to|et al|for example|licensed under)\b",
        toxic=False,
    ),
)


def apply_labeling_functions(
    texts: pa.Array, lfs: Sequence[LabelingFunction], terms: Sequence[str] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted (text index, LF index) pairs where an LF fires, as two parallel arrays.

    Each of ``terms`` is treated as an additional labeling function, indexed after ``lfs``.
    """
    lowercased = pc.utf8_lower(texts)
    term_lf_pairs = [(term, i) for i, lf in enumerate(lfs) for term in lf.terms]
    term_lf_pairs += [(term, i) for i, term in enumerate(terms, len(lfs))]
    lf_ids_by_term: dict[str, list[int]] = {}
    for term, lf in term_lf_pairs:
        lf_ids_by_term.setdefault(term, []).append(lf)
    stem_lengths = {len(term) - 1 for term in lf_ids_by_term if term.endswith("*")}
    text_ids, term, _ = find_term_occurrences(
        lowercased, stem_lengths, pa.array(lf_ids_by_term, pa.string())
    )
    lf_ids = pa.array(lf_ids_by_term.values(), pa.list_(pa.int64())).take(term)

    n_features = len(lfs) + len(terms)
    keys = [
        np.repeat(text_ids, lf_ids.value_lengths()) * n_features
        + lf_ids.values.to_numpy()
    ]
    for i, lf in enumerate(lfs):
        if lf.pattern:
            keys.append(
                np.flatnonzero(pc.match_substring_regex(lowercased, lf.pattern))
                * n_features
                + i
            )
    return np.divmod(_sorted_unique(np.concatenate(keys)), n_features)


def find_term_occurrences(
    lowercased: pa.Array,
    stem_lengths: Sequence[int],
    vocabulary: pa.Array | None = None,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Find the distinct (text, term) pairs in lowercased texts.

    Return the text indices, the term indices and the terms they refer to. The terms are
    ``vocabulary`` if given, or else all terms that occur.
    """
    words = TextBlock.of(lowercased).letter_words()
    uniques, word_ids = words.encoded()
    word_lengths = pc.utf8_length(uniques)
    text_ids = blocks.segment_ids(words.bounds)
    word_forms = [uniques]
    for length in stem_lengths:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(uniques, 0, length), "*", ""
        )
        word_forms.append(
            pc.if_else(pc.greater_equal(word_lengths, length), stems, None)
        )
    word_forms = pa.concat_arrays(word_forms)
    terms = pc.unique(word_forms).drop_null() if vocabulary is None else vocabulary
    keys = []
    for word_to_term in np.split(
        blocks.positions_in(word_forms, terms), 1 + len(stem_lengths)
    ):
        positions = np.flatnonzero((word_to_term >= 0)[word_ids])
        keys.append(
            text_ids[positions] * len(terms) + word_to_term[word_ids[positions]]
        )
    return *np.divmod(_sorted_unique(np.concatenate(keys)), len(terms)), terms


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    keys.sort()
    return keys[np.diff(keys, prepend=-1) > 0]
