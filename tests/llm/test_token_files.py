import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from martforge.llm.wavelet import WaveletMatrix, count_token, default_tokenizer, find_token, read_token_files, write_token_files

ODD = ["", None, " ", "  two  blanks ", "a b　d e", "it's 12.345,!!\n\n x's.", "é à ü 中文 字́", "İ ΑΣ. Σ,", ".̈ a.̈ ,", "<|endoftext|>. a<|endoftext|>b", "\x1c a\x1f,b", "3.14,15"]


def made_rows():
    """Made-up texts with odd signs, one very long."""
    rng = random.Random(3)
    word = lambda: rng.choice(["", "é", "don't", "12", "<"]) + "".join(rng.choices("abcdeéß.,'İ", k=rng.randint(1, 9)))
    texts = [rng.choice([" ", "\t ", "\n"]).join(word() for _ in range(n)) for n in [3, 40, 400, 1500] * 10 + [60_000]]
    return [(3 * k, text, "") for k, text in enumerate(ODD + texts)] + [(None, "no id", "")]


@pytest.mark.parametrize("n", [0, 1, 64, 1000])
def test_matrix_answers_like_the_plain_ids(n):
    ids = np.random.default_rng(n).choice([0, 1, 5, 6, 900, 1023], n)
    matrix = WaveletMatrix.of(ids.astype(np.uint32), 10)
    assert matrix.all().tolist() == ids.tolist()
    assert matrix.at(np.arange(n)).tolist() == ids.tolist()
    for token in (0, 1, 2, 5, 900, 1023, 5000, -1):
        assert matrix.places(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert [matrix.count(token, k) for k in range(0, n + 1, 37)] == [int((ids[:k] == token).sum()) for k in range(0, n + 1, 37)]


@pytest.mark.parametrize("shard_ids", [1, 1 << 22])
def test_files_hold_all_ids_in_order(spark, tmp_path, shard_ids):
    rows = made_rows()
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)
    path = str(tmp_path / "ids")
    write_token_files(docs, path, shard_ids=shard_ids)
    plain, start, wanted = Tokenizer.from_file(default_tokenizer()), 0, []
    for doc_id, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        wanted.append((doc_id, start, len(ids), ids))
        start += len(ids)
    got = read_token_files(spark, path).orderBy("doc_id").collect()
    assert [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.tokens, "<u4").tolist()) for r in got] == wanted
    places = {(d, k) for d, _, _, ids in wanted for k, x in enumerate(ids) if x == 267}
    assert places and {tuple(r) for r in find_token(spark, path, 267).collect()} == places
    assert count_token(spark, path, 267) == len(places)


def test_repeated_ids_and_empty_tables(spark, tmp_path):
    schema = "doc_id long, text string"
    write_token_files(spark.createDataFrame([(1, "b"), (1, "a"), (1, None)], schema), str(tmp_path / "a"))
    got = read_token_files(spark, str(tmp_path / "a")).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(1, 0, 1), (1, 1, 2), (1, 3, 2)]
    write_token_files(spark.createDataFrame([], schema), str(tmp_path / "b"))
    assert read_token_files(spark, str(tmp_path / "b")).count() == 0
