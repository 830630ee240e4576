"""SPDX licence expressions such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``."""

import re
from collections.abc import Collection, Iterator

PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_TOKEN_PATTERN = re.compile(r"[()]|[^\s()]+")
_IDENTIFIER_PATTERN = re.compile(r"[a-z0-9][a-z0-9.:-]*\+?")


def to_postfix(expression: str) -> list[str] | None:
    """Convert an expression to lowercase tokens in postfix order, or return None if it is malformed.

    Uses the shunting-yard algorithm, so arbitrarily deep nesting needs no recursion.
    """
    output: list[str] = []
    operator_stack: list[str] = []
    expects_operand, after_license = True, False
    for token in _TOKEN_PATTERN.findall(expression.lower()):
        in_exception = operator_stack[-1:] == ["with"]
        if expects_operand == (token in PRECEDENCE or token == ")"):
            return None
        if token in PRECEDENCE:
            if token == "with" and not after_license:
                return None
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                return None
            operator_stack.pop()
        elif token == "(" and not in_exception:
            operator_stack.append(token)
        elif _IDENTIFIER_PATTERN.fullmatch(token):
            output.append(token)
        else:
            return None
        after_license = expects_operand and token != "(" and not in_exception
        expects_operand = token in PRECEDENCE or token == "("
    return (
        None
        if expects_operand or "(" in operator_stack
        else output + operator_stack[::-1]
    )


def extract_licenses(postfix: list[str]) -> Iterator[str]:
    """Yield the license identifiers in a postfix expression, excluding exception identifiers."""
    for token, next_token in zip(postfix, [*postfix[1:], None]):
        if token not in PRECEDENCE and next_token != "with":
            yield token


def family(identifier: str) -> str:
    """Strip the version from an identifier: ``gpl`` for ``gpl-3.0-only``, ``cc-by-nc`` for ``cc-by-nc-4.0``."""
    return re.split(r"-\d|\+", identifier, maxsplit=1)[0]


def is_permitted(postfix: list[str], allowed: Collection[str]) -> bool:
    """Return whether the ``allowed`` licenses satisfy the expression.

    Entries are lowercase identifiers, families, or ``<license> with <exception>``. An exception only grants additional
    permissions, so it never disqualifies an allowed license.
    """
    stack: list[tuple[bool, str]] = []
    for token in postfix:
        if token not in PRECEDENCE:
            stack.append((token in allowed or family(token) in allowed, token))
            continue
        (right, right_name), (left, left_name) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left or f"{left_name} with {right_name}" in allowed, ""))
        else:
            stack.append((left and right if token == "and" else left or right, ""))
    return stack[0][0]
