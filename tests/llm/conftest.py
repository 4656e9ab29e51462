import os

import pytest


@pytest.fixture(scope="session")
def piece_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def texts():
    """Made-up texts with copies, near copies, a shared passage and odd rows."""
    import random

    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgo") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    passage = " ".join(rng.choice(words) for _ in range(60))
    rows = []
    for i in range(60):
        own = [rng.choice(words) for _ in range(rng.randint(30, 160))]
        rows.append(" ".join(own) + (" " + passage if i % 5 == 0 else ""))
        if i % 6 == 0:
            for _ in range(4):  # near copies
                edited = list(own)
                edited[rng.randrange(len(own))] = "edit"
                rows.append("\n".join([" ".join(edited[:20]), " ".join(edited[20:])]))
    rows += [rows[0], rows[0], None, "", "  \t\n", "one", "One", "two  words", "é ünï▁code 日本 🙂", "ab" * 3000, "x" * 5000]
    return list(enumerate(rows, 1))
