"""Pluggable per-batch model backends and their offline stand-ins.

A backend is a picklable zero-argument factory returning an object with a
batch method; Spark stages call the factory once per Python worker (see
``cached``) and then feed it whole Arrow batches.  The offline stand-ins
below need no model files or network.  They make every job runnable and
checkable; they are not the pretrained models a production deployment
would plug in (a sentence encoder, a summariser, a question-answering model,
a generator, an entity recogniser), and their outputs carry no model quality.
"""

from __future__ import annotations

import math
import re

import numpy as np
import xxhash

EMBED_DIM = 384
WORD = re.compile(r"\w+", re.UNICODE)

_CACHE: dict = {}


def cached(factory):
    """The backend built by ``factory``, built once per Python worker process."""
    if isinstance(factory, type):
        key = (factory.__module__, factory.__qualname__)
    else:
        key = (type(factory).__module__, type(factory).__qualname__, repr(sorted(vars(factory).items())))
    if key not in _CACHE:
        _CACHE[key] = factory()
    return _CACHE[key]


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class HashingEmbedder:
    """Stand-in sentence encoder: signed feature hashing of lower-cased words, L2-normalised.

    Equal texts get equal vectors; a text without words gets the zero vector.
    """

    dim = EMBED_DIM

    def embed(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        slots: dict[str, tuple[int, float]] = {}
        rows, cols, signs = [], [], []
        for row, text in enumerate(texts):
            for word in words(text):
                slot = slots.get(word)
                if slot is None:
                    h = xxhash.xxh64_intdigest(word.encode("utf-8"))
                    slot = slots[word] = (h % self.dim, 1.0 if (h >> 63) == 0 else -1.0)
                rows.append(row)
                cols.append(slot[0])
                signs.append(slot[1])
        np.add.at(out, (np.asarray(rows, dtype=np.int64), np.asarray(cols, dtype=np.int64)),
                  np.asarray(signs, dtype=np.float32))
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        np.divide(out, norms, out=out, where=norms > 0)
        return out


# Word lists of the stand-in sentiment scorer.
POSITIVE_WORDS = ("good", "great", "excellent", "happy", "love", "best", "positive", "success", "successful",
                  "benefit", "improve", "improved", "win", "gain", "strong", "well", "better", "clear", "easy")
NEGATIVE_WORDS = ("bad", "poor", "terrible", "sad", "hate", "worst", "negative", "failure", "fail", "failed",
                  "risk", "problem", "loss", "weak", "worse", "error", "difficult", "hard", "broken")


class LexiconSentiment:
    """Stand-in sentiment classifier: word-list balance, label POSITIVE or NEGATIVE with a score in [0.5, 1]."""

    def score(self, texts: list[str | None]) -> list[tuple[str, float]]:
        pos, neg = set(POSITIVE_WORDS), set(NEGATIVE_WORDS)
        out = []
        for text in texts:
            ws = words(text)
            balance = sum(w in pos for w in ws) - sum(w in neg for w in ws)
            confidence = 1.0 / (1.0 + math.exp(-abs(balance)))
            out.append(("NEGATIVE" if balance < 0 else "POSITIVE", confidence))
        return out


SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


def sentence_spans(text: str) -> list[tuple[int, int]]:
    """0-based, end-exclusive spans of the sentences of ``text``."""
    spans, start = [], 0
    for m in SENTENCE_END.finditer(text):
        spans.append((start, m.start()))
        start = m.end()
    if start < len(text):
        spans.append((start, len(text)))
    return [(s, e) for s, e in spans if text[s:e].strip()]


class CentralitySummarizer:
    """Extractive summariser: the sentences most like the others of their text, in text order.

    Sentences are joined by the cosine of their word counts, weighted by how
    few sentences hold a word; a random walk over this graph ranks them.  They
    are taken in rank order until ``min_words`` are reached, as long as they
    fit in ``max_words``; equal ranks go to the earlier sentence.
    """

    def __init__(self, min_words: int = 30, max_words: int = 130, damping: float = 0.85):
        self.min_words, self.max_words, self.damping = min_words, max_words, damping

    def ranks(self, sentences: list[str]) -> np.ndarray:
        number: dict[str, int] = {}
        places = [(row, number.setdefault(w, len(number))) for row, s in enumerate(sentences) for w in words(s)]
        counts = np.zeros((len(sentences), len(number) or 1))
        for row, column in places:
            counts[row, column] += 1
        weighted = counts * np.log1p(len(sentences) / np.maximum((counts > 0).sum(axis=0), 1))
        weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)
        alike = weighted @ weighted.T
        np.fill_diagonal(alike, 0)
        total = alike.sum(axis=1, keepdims=True)
        steps = np.where(total > 0, alike / np.maximum(total, 1e-12), 1 / len(sentences))
        rank = np.full(len(sentences), 1 / len(sentences))
        for _ in range(50):
            rank = (1 - self.damping) / len(sentences) + self.damping * rank @ steps
        return rank

    def summarize(self, texts: list[str | None]) -> list[str]:
        out = []
        for text in texts:
            sentences = [text[s:e].split() for s, e in sentence_spans(text or "")]
            if not sentences:
                out.append("")
                continue
            picked, count = [], 0
            for at in np.argsort(-np.round(self.ranks([" ".join(s) for s in sentences]), 9), kind="stable"):
                if count + len(sentences[at]) <= self.max_words:
                    picked.append(at)
                    count += len(sentences[at])
                if count >= self.min_words:
                    break
            # Only sentences longer than a whole summary were found: the first one is cut.
            out.append(" ".join(w for at in sorted(picked) for w in sentences[at]) or " ".join(sentences[0][:self.max_words]))
        return out


class OverlapReader:
    """Stand-in extractive reader: the context sentence sharing most words with the question.

    Returns ``(answer, confidence, start, end)`` with 0-based, end-exclusive
    offsets, so ``context[start:end] == answer``.
    """

    def answer(self, questions: list[str | None], contexts: list[str | None]):
        out = []
        for question, context in zip(questions, contexts):
            context = context or ""
            q = set(words(question))
            best, best_score = None, -1.0
            for s, e in sentence_spans(context):
                ws = words(context[s:e])
                score = len(q.intersection(ws)) / math.sqrt(len(ws) + 1)
                if score > best_score:
                    best, best_score = (s, e), score
            if best is None:
                out.append((None, 0.0, None, None))
                continue
            s, e = best
            confidence = best_score / (best_score + 1.0) if best_score > 0 else 0.0
            out.append((context[s:e], float(confidence), s, e))
        return out


class ExtractiveGenerator:
    """Stand-in generator: answers a prompt with its context sentence nearest the question, capped in words.

    A prompt without the context/question layout is answered with its own
    leading words.  Decoding is deterministic (no sampling).
    """

    def __init__(self, max_length: int = 1024):
        self.max_length = max_length
        self.reader = OverlapReader()

    def generate(self, prompts: list[str | None]) -> list[str]:
        out = []
        for prompt in prompts:
            prompt = prompt or ""
            m = re.search(r"Context:(.*?)Question:(.*?)(?:Based on the context|$)", prompt, re.S)
            if m:
                answer = self.reader.answer([m.group(2)], [m.group(1).strip()])[0][0] or ""
            else:
                answer = prompt.strip()
            out.append(" ".join(answer.split()[: self.max_length]))
        return out


# Patterns of the stand-in entity recogniser: label to Python regular expression.
ENTITY_PATTERNS = {
    "EMAIL": r"\S*@\S*\.\S*",
    "URL": r"https?://\S+",
    "DATE": r"\b\d{4}-\d{2}-\d{2}\b",
    "MONEY": r"[$€£]\s?\d[\d,]*(?:\.\d+)?",
    "NUMBER": r"(?<![\w.])\d+(?:\.\d+)?(?![\w.])",
    "PROPER": r"\b[A-Z][a-z]+(?:\s+[A-Z][a-z]+)+\b",
}


class PatternTagger:
    """Stand-in entity recogniser: labelled pattern matches ``(label, text, start)`` in text order."""

    def __init__(self, patterns: dict[str, str] | None = None):
        self.patterns = [(label, re.compile(p)) for label, p in (patterns or ENTITY_PATTERNS).items()]

    def tag(self, texts: list[str | None]):
        out = []
        for text in texts:
            found = []
            for label, pattern in self.patterns:
                found += [(label, m.group(0), m.start()) for m in pattern.finditer(text or "")]
            out.append(sorted(found, key=lambda t: (t[2], t[0])))
        return out


# Words that open a noun chunk in the stand-in chunker, and prepositions before an object.
DETERMINERS = ("the", "a", "an", "this", "that", "these", "those", "its", "their", "our", "his", "her", "my", "your")
PREPOSITIONS = ("of", "in", "on", "at", "by", "for", "with", "from", "to", "into", "about", "over", "under")


class HeuristicChunker:
    """Stand-in dependency parser for key phrases: determiner-led noun chunks with a position role.

    A chunk right after a preposition is ``pobj``; the first chunk of a
    sentence is ``nsubj``; a later one is ``dobj``.  Returns ``(text, dep, start)``.
    """

    def chunks(self, texts: list[str | None]):
        dets, preps = set(DETERMINERS), set(PREPOSITIONS)
        out = []
        for text in texts:
            text = text or ""
            found = []
            for s, e in sentence_spans(text):
                tokens = [(m.group(0), m.start() + s) for m in re.finditer(r"\w+", text[s:e])]
                seen_chunk = False
                i = 0
                while i < len(tokens):
                    word = tokens[i][0]
                    if word.lower() in dets and i + 1 < len(tokens):
                        j = i + 1
                        while j + 1 < len(tokens) and tokens[j + 1][0].lower() not in dets | preps:
                            j += 1
                        start, end = tokens[i][1], tokens[j][1] + len(tokens[j][0])
                        prev = tokens[i - 1][0].lower() if i > 0 else ""
                        dep = "pobj" if prev in preps else ("dobj" if seen_chunk else "nsubj")
                        found.append((text[start:end], dep, start))
                        seen_chunk = True
                        i = j + 1
                    else:
                        i += 1
            out.append(found)
        return out
