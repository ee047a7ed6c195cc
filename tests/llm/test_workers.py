"""Worker functions on machines where the library is not installed, and the memory of the token encoder."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from creditdrift.llm import hard_negatives, resampling, tokens, toxicity

TEXTS = ["some words, and some more words", "", None, "an  odd   one\n é山"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_functions_run_where_the_library_is_missing(tokenizer_file, tmp_path):
    tree = hard_negatives.Tree()
    tree.grow(np.arange(40.0).reshape(20, 2), 3, 5)
    model = toxicity.learn([("bad words here", 1), ("good words here", 0)] * 9)
    calls = (tokens.encoder, tokenizer_file, TEXTS, resampling.run_checksums, tree, model)
    (tmp_path / "calls").write_bytes(cloudpickle.dumps(calls))
    script = """
import pickle, sys
import numpy as np
import pyarrow as pa
try:
    import creditdrift
except ImportError:
    pass
else:
    raise SystemExit("the library is installed")
encoder, file, texts, checksums, tree, model = pickle.load(open(sys.argv[1], "rb"))
assert encoder(file) is encoder(file)
print(*encoder(file).encode(pa.array(texts))[0].tolist())
checksums(texts), tree.place(np.ones((2, 2)), *tree.empty_ranges()), model.score("bad")
"""
    done = subprocess.run([sys.executable, "-I", "-c", script, str(tmp_path / "calls")], cwd=tmp_path, capture_output=True, text=True, timeout=60)
    assert done.returncode == 0, done.stderr
    assert done.stdout.split() == [str(k) for k in tokens.encoder(tokenizer_file).encode(pa.array(TEXTS))[0]]


def test_forgetting_words_changes_no_ids(tokenizer_file):
    from tokenizers import Tokenizer

    plain, small = Tokenizer.from_file(tokenizer_file), tokens.Encoder(tokenizer_file, cache_words=40)
    rng = np.random.default_rng(2)
    for _ in range(12):
        texts = [" ".join(f"word{k}" for k in rng.geometric(0.05, size=15)) for _ in range(3)]
        ids, counts = small.encode(pa.array(texts))
        want = [plain.encode(t, add_special_tokens=False).ids for t in texts]
        assert ids.tolist() == sum(want, []) and counts.tolist() == [len(w) for w in want]


def test_words_with_line_breaks_are_encoded_together(tokenizer_file):
    """Only words at the start of a text, or with white space at their ends, are encoded one by one."""
    from tokenizers import Tokenizer

    plain, fast, alone = Tokenizer.from_file(tokenizer_file), tokens.Encoder(tokenizer_file), []
    one_by_one = fast._encoded
    fast._encoded = lambda words: alone.extend(words) or one_by_one(words)
    texts = ["First line.\nSecond\tline,\r\n\nthird\x00 line\n ends", "Other\u00a0text \x1fwith\u2028odd ends\n", "a \u0301b it's \n", "", None]
    ids, counts = fast.encode(pa.array(texts))
    want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(want, []) and counts.tolist() == [len(w) for w in want]
    assert " line.\nSecond\tline,\r\n\nthird\x00" not in alone and not any(w[:1] == " " and w.strip() == w[1:] for w in alone)
