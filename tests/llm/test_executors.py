"""What tasks run must load on executors that lack this package."""

import subprocess
import sys
from functools import partial

import pytest
from pyspark.cloudpickle import dumps
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.group_ops import PandasGroupedOpsMixin

from duowiki.llm import queries, repeats
from tests.llm.conftest import folder

LOAD = "import pickle, sys; [f() if c else f for c, f in pickle.load(sys.stdin.buffer)]; assert 'duowiki' not in sys.modules"


def load_elsewhere(functions, tmp_path):
    done = subprocess.run([sys.executable, "-c", LOAD], input=dumps(functions), cwd=tmp_path, env={"PATH": ""}, capture_output=True)
    assert done.returncode == 0, done.stderr.decode()[-500:]


@pytest.mark.parametrize("query", ["token_round_trip", "token_file_index", "packed_sequences", "secrets_found", "document_languages",
                                   "repeats_removed", "near_duplicates", "near_duplicate_vectors", "exact_duplicates"])
def test_functions_of_tasks(spark, query, tmp_path, monkeypatch):
    sent = []
    for owner, name in ((DataFrame, "mapInArrow"), (PandasGroupedOpsMixin, "applyInArrow")):
        plain = getattr(owner, name)
        monkeypatch.setattr(owner, name, lambda self, f, *args, plain=plain, **more: (sent.append((False, f)), plain(self, f, *args, **more))[1])
    getattr(queries, query)(spark, folder("odd"))
    assert sent
    load_elsewhere(sent, tmp_path)


def test_constants_are_made_on_the_spot(tmp_path):
    load_elsewhere([(True, partial(repeats.stretches, b"ab" * 500, 400))], tmp_path)
