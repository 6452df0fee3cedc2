import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH", "")) if p)


@pytest.fixture(scope="session")
def spark():
    from liftframe.session import ensure_checkpoint_dir, local_session

    session = local_session("corpus-tests", shuffle_partitions=4)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def texts():
    """Documents made up for the tests: copies, edited copies, a shared passage, repeats, nulls and a long text."""
    import random

    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["an", "er", "ti", "on", "sh", "é", "le"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() + ("." if rng.random() < 0.1 else "") for _ in range(n))
    base = [prose(rng.randint(60, 200)) for _ in range(30)]
    edited = [" ".join(w if i % 50 else "changed" for i, w in enumerate(t.split())) for t in base[:8]]
    passage = prose(60)
    pasted = [f"{prose(40)} {passage} {prose(30)}" for _ in range(4)]
    odd = [None, "", " \t\n", "one", "one", "one two three four", "a b " * 40, base[0], base[0], "x" * 3000, prose(6000)]
    return list(enumerate(base + edited + pasted + odd)) + [(3, base[3]), (None, base[5]), (None, None)]


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, t, "en", None if k % 3 else "s", k) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_shingles int").repartition(3)
