import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return folder


#: Words and separators that made-up texts are put together from.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "a  b\n\n c   d 　　e\n  f.",
    "don't stop.Now, 3.14\tok <|endoftext|> x<|endoftext|>\r\nend ",
    "émile à ça, ß. \x00 ñ 日本語 テキスト 😀 👍🏽",
]
