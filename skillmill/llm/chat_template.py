"""An instruction template whose output can be parsed back into messages, whatever their content."""

from __future__ import annotations

import re
from collections.abc import Sequence

from skillmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

Message = tuple[str, str]

# Control strings: the beginning-of-sequence token, the delimiters around each known role's text,
# and the fallback delimiters around the name and text of any other role.
BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
FALLBACK_DELIMITERS = ("[ROLE]", "[SAYS]", "[/ROLE]")

CONTROL_STRINGS = (
    BOS_TOKEN,
    *(token for pair in ROLE_DELIMITERS.values() for token in pair),
    *FALLBACK_DELIMITERS,
)

_CONTROL_RE = re.compile("({})".format("|".join(map(re.escape, CONTROL_STRINGS))))
_ROLE_BY_END_DELIMITER = {
    end_tag: role for role, (_, end_tag) in ROLE_DELIMITERS.items()
}


def escape(text: str) -> str:
    """Double every backslash and insert one after the first character of each control string."""
    return _CONTROL_RE.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return re.sub(r"\\(.)", r"\1", text)


def instruction_template(messages: Sequence[Message]) -> str:
    """Render (role, text) pairs, escaping any control strings they contain."""
    parts = [BOS_TOKEN]
    for role, text in messages:
        if role in ROLE_DELIMITERS:
            start_tag, end_tag = ROLE_DELIMITERS[role]
        else:
            start_tag = FALLBACK_DELIMITERS[0] + escape(role) + FALLBACK_DELIMITERS[1]
            end_tag = FALLBACK_DELIMITERS[2]
        parts += [start_tag, escape(text), end_tag]
    return "".join(parts)


def parse_messages(formatted: str) -> list[Message]:
    """Parse complete turns rendered by ``instruction_template`` back into messages."""
    parts = _CONTROL_RE.split(formatted)
    messages = []
    for i in range(1, len(parts), 2):
        if parts[i] in _ROLE_BY_END_DELIMITER:
            messages.append((_ROLE_BY_END_DELIMITER[parts[i]], unescape(parts[i - 1])))
        elif parts[i] == FALLBACK_DELIMITERS[2]:
            messages.append((unescape(parts[i - 3]), unescape(parts[i - 1])))
    return messages
