"""What a licence expression such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)`` allows."""

import re
from collections.abc import Iterator

# Usage categories, from least to most restrictive. OR resolves to the less restrictive operand,
# AND to the more restrictive one.
USAGES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "unknown",
    "proprietary",
)

# Usage category of each license family, keyed by lowercase SPDX identifier prefix.
FAMILY_USAGES = {
    "0bsd": "permissive",
    "agpl": "copyleft",
    "all-rights-reserved": "proprietary",
    "apache": "permissive",
    "artistic": "weak-copyleft",
    "bsd": "permissive",
    "bsl": "permissive",
    "busl": "proprietary",
    "cc-by": "permissive",
    "cc-by-nc": "non-commercial",
    "cc-by-nd": "no-derivatives",
    "cc-by-sa": "copyleft",
    "cc0": "public-domain",
    "cddl": "weak-copyleft",
    "epl": "weak-copyleft",
    "eupl": "copyleft",
    "gfdl": "copyleft",
    "gpl": "copyleft",
    "isc": "permissive",
    "lgpl": "weak-copyleft",
    "mit": "permissive",
    "mpl": "weak-copyleft",
    "odbl": "copyleft",
    "public-domain": "public-domain",
    "unlicense": "public-domain",
    "zlib": "permissive",
}
UNKNOWN = "unknown"
FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted(FAMILY_USAGES, key=len, reverse=True))})(?=$|[-+]|v?\\d)"
)
# Exceptions that let other code link to copyleft code while keeping its own license.
LINKING_EXCEPTION_PATTERN = re.compile(
    "autoconf|bison|classpath|font|gcc|linking|linux-syscall|llvm"
)

TOKEN_PATTERN = re.compile(r"[()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def family_of(identifier: str) -> str:
    """Return the family of a lowercase license identifier, or ``unknown``."""
    match = FAMILY_PATTERN.match(identifier)
    return match[1] if match else UNKNOWN


def evaluate(expression: str) -> tuple[str, list[str]]:
    """Return an expression's usage category and the sorted license families it references.

    WITH binds tighter than AND, and AND tighter than OR. A malformed expression has the usage
    ``unknown``, but its license families are still returned.
    """
    tokens = TOKEN_PATTERN.findall(expression.lower())
    license_ids = (
        token
        for prev_token, token in zip(["", *tokens], tokens)
        if prev_token != "with" and token not in PRECEDENCE and token not in "()"
    )
    families = sorted(set(map(family_of, license_ids))) or [UNKNOWN]
    try:
        return USAGES[_evaluate_postfix(to_postfix(tokens))], families
    except ValueError:
        return UNKNOWN, families


def to_postfix(tokens: list[str]) -> Iterator[str]:
    """Convert infix tokens to postfix order using Dijkstra's shunting-yard algorithm."""
    operator_stack, expects_operand = [], True
    for token in ("(", *tokens, ")"):
        if expects_operand == (token in PRECEDENCE or token == ")"):
            raise ValueError(f"Unexpected {token!r}.")
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            yield token
        else:
            while operator_stack and PRECEDENCE.get(
                operator_stack[-1], 0
            ) >= PRECEDENCE.get(token, 1):
                yield operator_stack.pop()
            if not operator_stack:
                raise ValueError("A parenthesis is closed that was never opened.")
            if token == ")":
                operator_stack.pop()
            else:
                operator_stack.append(token)
        expects_operand = token == "(" or token in PRECEDENCE
    if operator_stack:
        raise ValueError("A parenthesis is never closed.")


def _evaluate_postfix(tokens: Iterator[str]) -> int:
    """Evaluate postfix tokens and return an index into ``USAGES``.

    Each stack entry holds a usage index and an identifier, which is None for a subexpression.
    """
    stack = []
    for token in tokens:
        if token not in PRECEDENCE:
            stack.append(
                (USAGES.index(FAMILY_USAGES.get(family_of(token), UNKNOWN)), token)
            )
            continue
        (right, exception_id), (left, license_id) = stack.pop(), stack.pop()
        if token != "with":
            left = max(left, right) if token == "and" else min(left, right)
        elif not (license_id and exception_id):
            raise ValueError("WITH joins one licence and one exception.")
        elif USAGES[left] == "copyleft" and LINKING_EXCEPTION_PATTERN.search(
            exception_id
        ):
            left = USAGES.index("weak-copyleft")
        stack.append((left, None))
    return stack[0][0]
