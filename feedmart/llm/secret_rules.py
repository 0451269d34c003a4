"""Regex rules for secret detection."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A regex whose capture `group` is treated as a secret if it has at least `min_length` characters.

    A finding spans the secret. With `whole_match` it also spans the matched context, such as a sensitive key name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """Version id hashed from the rule definition, so edits never need a manual version bump."""
        definition = f"{'whole ' if self.whole_match else ''}{self.group} {self.min_length} {self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the [start, end) code point spans of findings among the leftmost non-overlapping matches."""
        return [
            match.span(0 if self.whole_match else self.group)
            for match in re.finditer(self.pattern, text, re.ASCII)
            if match.end(self.group) - match.start(self.group) >= self.min_length
        ]

    def secret_span(self, text: str, start: int, end: int) -> tuple[int, int]:
        """Return the span of a finding's secret value, excluding any matched context."""
        if not self.whole_match:
            return start, end
        return re.compile(self.pattern, re.ASCII).match(text, start).span(self.group)


# Values assigned to sensitive key names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials with a published format. Each pattern has a literal prefix, which keeps the search fast.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s++[A-Za-z0-9+/=]{32,})*)",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)@", 1, 3),
    Rule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", 1),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{30,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES
