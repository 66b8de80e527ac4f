"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
import struct
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, combinations, groupby, product

import numpy as np
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import Document, tokenizer_file, split_words


def find_consecutive_runs(positions: set[int]) -> list[tuple[int, int]]:
    """Return the maximal runs of consecutive integers as half-open intervals."""
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda entry: entry[1] - entry[0]
        )
    )
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def remove_duplicate_substrings(docs: Sequence[Document], length: int) -> list[tuple]:
    """Return (ID, byte count, removed byte count, removed spans, remaining bytes) for each document."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(docs, texts):
        duplicate_runs = find_consecutive_runs(
            {
                start
                for start in range(len(text))
                if counts[text[start : start + length]] > 1
            }
        )
        removed = {
            pos
            for first, stop in duplicate_runs
            for pos in range(first, stop + length - 1)
        }
        remaining_bytes = bytes(
            byte for pos, byte in enumerate(text) if pos not in removed
        )
        results.append(
            (
                doc_id,
                len(text),
                len(removed),
                find_consecutive_runs(removed),
                remaining_bytes,
            )
        )
    return results


def has_duplicate_ngrams(docs: Sequence[Document], window: int) -> list[bool]:
    """Return whether each document contains a `window`-word n-gram that occurs more than once in the corpus."""
    tokenized = (split_words(text) for _, text in docs)
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    return [any(counts[ngram] > 1 for ngram in ngrams) for ngrams in doc_ngrams]


def remove_duplicate_passages(docs: Sequence[Document], window: int) -> list[tuple]:
    """Return (ID, word count, removed word count, removed spans, remaining text) per document. IDs must be unique."""
    seen, results = set(), []
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        remaining_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                find_consecutive_runs(removed),
                remaining_text,
            )
        )
    return results


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """Compute the unsigned 64-bit SimHash of a text."""
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_words, 0) + 1) if words else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + shingle_words]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(hashes: dict[int, int], max_distance: int) -> dict[int, int]:
    """Map each ID to the smallest ID in its component, linking hashes within Hamming distance `max_distance`."""
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= max_distance
    ]
    labels = {node: node for node in hashes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def water_filling(sizes: dict, weights: dict, scale: float, max_epochs: float) -> dict:
    """Compute target sizes per source, clamping and redistributing the excess by weight until none exceeds its cap."""
    targets = {
        source: scale * sum(sizes.values()) * weights[source] / sum(weights.values())
        for source in sizes
    }
    uncapped = set(sizes)
    while over_cap := {
        source for source in uncapped if targets[source] > max_epochs * sizes[source]
    }:
        excess = sum(
            targets[source] - max_epochs * sizes[source] for source in over_cap
        )
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap
        for source in uncapped:
            targets[source] += (
                excess * weights[source] / sum(weights[other] for other in uncapped)
            )
    return targets


def nearest(vectors: np.ndarray, query_idx: int, k: int) -> list[tuple[int, float]]:
    """Return (index, cosine similarity) for the `k` nearest neighbors of a vector, excluding itself."""
    norms = np.linalg.norm(vectors, axis=1)
    scores = (vectors * vectors[query_idx]).sum(axis=1) / (norms * norms[query_idx])
    return [
        (idx, scores[idx])
        for idx in np.argsort(-scores, kind="stable").tolist()
        if idx != query_idx
    ][:k]


def weighted_containment(item_words: list[str], doc_words: list[str]) -> float:
    """Return the fraction of an item's five-word shingles found in a document, weighted by character length."""
    item_shingles, doc_shingles = (
        Counter(" ".join(words[i : i + 5]).casefold() for i in range(len(words) - 4))
        for words in (item_words, doc_words)
    )
    return sum(map(len, (item_shingles & doc_shingles).elements())) / sum(
        map(len, item_shingles.elements())
    )


def token_groups(
    text: str | None, tokenizer_a: Tokenizer, tokenizer_b: SentencePieceProcessor
) -> list[tuple[list[int], list[int]]]:
    """Encode the full text with both tokenizers and return the A and B token IDs of each aligned group."""
    if not text:
        return []
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }

    def piece_to_bytes(piece_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(piece_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    ids = tokenizer_a.encode(
        " " + text, add_special_tokens=False
    ).ids, tokenizer_b.encode(text)
    token_bytes = [
        bytes(map(char_to_byte.get, tokenizer_a.id_to_token(token_id)))
        for token_id in ids[0]
    ], list(map(piece_to_bytes, ids[1]))
    if any(b"".join(side) != (" " + text).encode() for side in token_bytes):
        return []
    end_offsets = [list(accumulate(map(len, side))) for side in token_bytes]
    boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
    groups = [([], []) for _ in boundaries]
    for side in (0, 1):
        for token_id, end in zip(ids[side], end_offsets[side]):
            groups[bisect_left(boundaries, end)][side].append(token_id)
    return groups


def alignment_measures(docs: Sequence[Document]) -> tuple[list[tuple], Counter]:
    """Return one row per document (ID, six metrics, serialized groups) and each token pair's document frequency."""
    tokenizer_a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=tokenizer_file("piece_bpe_32k.model")
    )
    doc_groups = [token_groups(text, tokenizer_a, tokenizer_b) for _, text in docs]
    doc_links = [
        Counter(pair for group in groups for pair in product(*group))
        for groups in doc_groups
    ]
    doc_freq = Counter(pair for links in doc_links for pair in links)
    max_doc_freq = Counter()
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    rows = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                count
                for pair, count in links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(count * doc_freq[pair] for pair, count in links.items()),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        )
        for (doc_id, _), groups, links in zip(docs, doc_groups, doc_links)
    ]
    return rows, doc_freq


def extract_terms(text: str | None) -> list[bytes]:
    """Extract runs of ASCII letters and non-ASCII characters as UTF-8 bytes, lowercasing ASCII only."""
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def source_audit(
    docs: Sequence[tuple], min_documents: int = 30, top_terms: int = 50
) -> list[tuple]:
    """Compute (lang, source, part, item, value, rank) audit rows from (lang, source, text) documents."""
    rows = []
    for lang in {lang or "" for lang, _, _ in docs}:
        lang_docs = [
            (source or "", extract_terms(text))
            for doc_lang, source, text in docs
            if (doc_lang or "") == lang
        ]
        vocab = [
            term
            for term, n in Counter(
                t for _, terms in lang_docs for t in set(terms)
            ).items()
            if n >= min_documents
        ]
        counts = {source: Counter() for source, _ in lang_docs}
        for source, terms in lang_docs:
            counts[source].update(terms)

        def compute_smoothed_probs(term_counts: Counter) -> dict[bytes, int]:
            total = sum(term_counts[term] + 5 for term in vocab)
            return {
                term: 1 + 10**9 * (term_counts[term] + 5) // total for term in vocab
            }

        overall, by_source = compute_smoothed_probs(sum(counts.values(), Counter())), {
            name: compute_smoothed_probs(n) for name, n in counts.items()
        }
        for source, p in by_source.items():
            distances = {
                name.encode(): sum(abs(p[t] - q[t]) for t in vocab)
                for name, q in by_source.items()
            }
            del distances[source.encode()]
            overrepresented = {
                t: p[t] - overall[t]
                for t in vocab
                if counts[source][t] and p[t] > overall[t]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", overrepresented, top_terms),
            ):
                ranked = enumerate(
                    sorted(values, key=lambda item: (-values[item], item))[:limit], 1
                )
                rows += [
                    (lang, source, part, item.decode(), values[item], rank)
                    for rank, item in ranked
                ]
    return rows


def multiset_fingerprint(text: str | None) -> bytes:
    """Compute the multiset fingerprint of a text's paragraphs using arbitrary-precision Python integers."""
    lane_sums, sign_sums = [0, 0], [0] * 256
    for paragraph, count in Counter(filter(None, (text or "").split("\n"))).items():
        digest = hashlib.blake2b(paragraph.encode(), digest_size=48).digest()
        lane_sums = [
            total + count * lane
            for total, lane in zip(lane_sums, struct.unpack("<2Q", digest[:16]))
        ]
        bits = f"{int.from_bytes(digest[16:]):0256b}"
        sign_sums = [
            total + (count if bit == "1" else -count)
            for total, bit in zip(sign_sums, bits)
        ]
    return struct.pack(
        "<2Q256H",
        *(total % 2**64 for total in lane_sums),
        *(total % 2**16 for total in sign_sums),
    )
