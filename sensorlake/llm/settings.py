"""Settings shared by the jobs and the corpus pipeline."""

from __future__ import annotations

import os

from sensorlake.llm.url_filter import ALLOW, BLOCK, Rule

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOKENIZER_NAME = "byte_bpe_50k.json"

SOURCE_WEIGHTS = (1, 2, 3)
MAX_COPIES = 3

MIN_QUALITY = 0.3
# Below this score, almost none of a text's frequent n-grams appear in any language profile.
MIN_LANGUAGE_SCORE = 0.2

SITE_RULES = (
    Rule.for_site(BLOCK, "net", "/"),
    Rule.for_site(ALLOW, "example.net", "/en/"),
    Rule.for_site(BLOCK, "example.com", "/de/"),
    Rule.for_site(ALLOW, "org", "/fr/"),
)


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path under ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
