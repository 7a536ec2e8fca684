"""Tokenizer loading. Files are read on the driver, so executors need no local copy."""

import os
from pathlib import Path

from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return Path(directory, name)


def read_tokenizer(path: str | Path) -> Tokenizer:
    """Load a ``tokenizers`` file with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
