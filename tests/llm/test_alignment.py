"""Alignment of two tokenizers against a plain version; all texts are invented."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import alignment
from tidemark.llm.tokens import load_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    None, "", " ", "\n", "one", "The cat sat.", "The cat sat.", " two  spaces\n\nand\tlines \n", "naïve façade 漢字 😀 \x00", "▁ is changed",
    "<|endoftext|> and <s> are text </s>", "internationalisation's 12345 #### ab1c2", " nbsp 　x", "a" * 3000 + "b", "x" + " " * 50_000 + "y", "word " * 3000,
]


def plain(text):
    """Groups of token ids by comparing all token ends."""
    reader = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    reader.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    letters = {c: b for b, c in byte_letters().items()}
    a = reader.encode(" " + text, add_special_tokens=False).ids
    b = model.encode(text)
    of_a = [bytes(letters[c] for c in reader.id_to_token(i)) for i in a]
    of_b = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or b"".join(of_a) != b"".join(of_b) or b"".join(of_a) != (" " + text).encode():
        return []
    groups, i, j, end_a, end_b = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if end_a == end_b and groups[-1][0]:
            groups.append(([], []))
        if end_a <= end_b:
            groups[-1][0].append(a[i])
            end_a += len(of_a[i])
            i += 1
        else:
            groups[-1][1].append(b[j])
            end_b += len(of_b[j])
            j += 1
    return groups


def byte_letters():
    """How a byte-level vocabulary writes each byte: printable ones as themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in own)}


@pytest.mark.parametrize("held", [3, 1_000_000])
def test_groups_and_link_counts(spark, monkeypatch, held):
    monkeypatch.setattr(alignment, "HELD", held)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "The cat sat.", 1)], "doc_id long, text string, links int")
    got = alignment.with_link_counts(alignment.aligned(docs.repartition(3)).withColumn("digest", F.sha2("groups", 256)))
    found = {r["doc_id"]: r for r in got.collect()}
    every = {i: plain(t or "") for i, t in [*enumerate(TEXTS), (None, "The cat sat.")]}
    pairs = {i: Counter() for i in every}
    for i, groups in every.items():
        for a, b in groups:
            in_a, in_b = Counter(a), Counter(b)
            pairs[i].update({(x, y): in_a[x] * in_b[y] for x in in_a for y in in_b})
    counts = Counter(pair for links in pairs.values() for pair in links)
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    assert set(found) == set(every)
    for i, groups in every.items():
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        row = found[i]
        assert row["digest"] == hashlib.sha256(text.encode()).hexdigest(), i
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert row["n_links"] == sum(pairs[i].values())
        assert row["n_best"] == sum(n for p, n in pairs[i].items() if counts[p] == best[p[0]])
        assert row["count_sum"] == sum(n * counts[p] for p, n in pairs[i].items()), (i, pairs[i])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_link_counts(alignment.aligned(docs)).count() == 0


@pytest.mark.parametrize("special", [True, False])
def test_long_runs_of_blanks_give_the_same_ids(special):
    texts = ["a" + " " * 200_000 + "b", " " * 30_000, "a" + "\n" * 30_000 + "<|endoftext|>" + " " * 30_000 + "<|endoftext|>b", "x" + " \t" * 15_000 + "\n7"]
    fast, whole = (load_encoder(os.path.join(FOLDER, f"byte_bpe_50k.{kind}"), special) for kind in ("tiktoken", "json"))
    assert [fast(t) for t in texts] == [whole(t) for t in texts]
    assert len(fast("a" + " " * 2_000_000 + "b")) == 2_000_001
