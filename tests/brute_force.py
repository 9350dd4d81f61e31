"""Brute-force, single-machine reference implementations of the operators, for small inputs."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np

from tests.rows import read_table_rows


def words(line: str | None) -> list[str]:
    return [word.lower() for word in re.findall("[a-zA-Z]+", line or "")]


def phrase_counts(lines) -> Counter:
    return Counter(
        " ".join(tokens[start : start + n])
        for tokens in map(words, lines)
        for n in range(1, 6)
        for start in range(len(tokens) - n + 1)
    )


def order(phrase: str) -> int:
    return phrase.count(" ") + 1


def terms(body: str) -> list[str]:
    text = re.sub("<[^>]*>", " ", body).replace("\\n", " ")
    chars = (
        " " if c in "0123456789" or unicodedata.category(c)[0] == "P" else c
        for c in text
    )
    return re.findall(r"\S+", "".join(chars).lower(), re.ASCII)


def tfidf_scores(data_dir: str) -> dict[str, dict[str, float]]:
    fields = [
        (row["line"] or "").split("\t")
        for row in read_table_rows(data_dir, "article_lines")
    ]
    articles = [(parts[1], parts[3]) for parts in fields if len(parts) >= 4]
    term_freq = defaultdict(Counter)
    for title, body in articles:
        term_freq[title].update(terms(body))
    doc_freq = Counter(term for counts in term_freq.values() for term in counts)
    return {
        title: {
            term: n * math.log(len(articles) / doc_freq[term])
            for term, n in counts.items()
        }
        for title, counts in term_freq.items()
    }


def normalized_tfidf_matrix(data_dir: str) -> tuple[list[str], list[str], np.ndarray]:
    """Return the sorted titles and terms with a positive score, and L2-normalized title vectors."""
    scores = tfidf_scores(data_dir)
    titles = sorted(title for title, row in scores.items() if any(row.values()))
    vocabulary = sorted({term for row in scores.values() for term in row if row[term]})
    matrix = np.array(
        [[scores[title].get(term, 0.0) for term in vocabulary] for title in titles]
    )
    return titles, vocabulary, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def read_edges(data_dir: str) -> set[tuple[str, str]]:
    lines = (row["line"] or "" for row in read_table_rows(data_dir, "arc_lines"))
    fields = (re.findall(r"\S+", line, re.ASCII) for line in lines)
    return {(parts[0], parts[1]) for parts in fields if len(parts) >= 2}


def shortest_path_lengths(edges, source) -> dict:
    """Return the hop count from ``source`` to each reachable vertex, using breadth-first search."""
    distances, frontier = {source: 0}, {source}
    while frontier:
        depth = max(distances.values()) + 1
        frontier = {
            dst for src, dst in edges if src in frontier and dst not in distances
        }
        distances.update(dict.fromkeys(frontier, depth))
    return distances


def solve_pagerank(edges, vertices, damping: float = 0.85) -> dict:
    """Solve PageRank as a linear system, redistributing the rank of dangling vertices uniformly."""
    index = {vertex: i for i, vertex in enumerate(vertices)}
    adjacency = np.zeros((len(index), len(index)))
    for src, dst in edges:
        adjacency[index[dst], index[src]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(index)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(index, np.linalg.solve(coefficients, np.full(len(index), 1 - damping)))
    )
