"""Read vocabularies in the JSON format of the ``tokenizers`` library."""

import json
import os
from pathlib import Path

# Vocabularies are sent to every executor. The largest in common use are a third of this limit.
MAX_FILE_BYTES = 100 << 20

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
BYTE_CHARACTERS = [
    chr(256 + _NON_PRINTABLE_BYTES.index(b)) if b in _NON_PRINTABLE_BYTES else chr(b)
    for b in range(256)
]
_CHARACTER_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
}


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


def read_tokenizer(path: str) -> dict:
    file = Path(path)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    return json.loads(file.read_text(encoding="utf-8"))


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_CHARACTER_TO_BYTE).encode("latin-1")
