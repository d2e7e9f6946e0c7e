"""SQL expression builders for JSON that is parsed once into Spark's VARIANT type."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from headrace.functions.sql import ident, let, literal

# The first alternative is a fast path for strings without escaped quotes, which Java scans much faster.
_STRING = r'(?>"(?>[^"]*)(?<!\\)"|"(?:[^"\\]++|\\.)*+")'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"

# VARIANT normalizes numbers: 1.50 is read back as 1.5 and 1e3 as 1000.0. When the original formatting
# must be preserved, such numbers are parsed as strings prefixed with a Unicode noncharacter.
_NUMBER_MARKER = "\ufdd0"
_STABLE_NUMBER = r"(?!-0(?![.\d]))-?\d{1,18}+(?:\.\d{1,18}+(?<!0))?+(?![\d.eE])"
_UNSTABLE_NUMBER_PRECHECK = rf"[:,\[]\s*+(?={_NUMBER}\s*+[,}}\]])(?!{_STABLE_NUMBER})"
_NEXT_UNSTABLE_NUMBER = rf'\G((?:{_STRING}|[^"\d-]|{_STABLE_NUMBER})*+)({_NUMBER})'
_MARKED_NUMBER = f'"{_NUMBER_MARKER}([^"]*)"'

_NEXT_SCALAR = rf"\G((?:{_STRING}\s*+:|[\s,\[\]{{}}])*+)(?:{_STRING}|[^\s,\[\]{{}}]++)"

# The default parser rejects strings over 20 million characters, so large inputs are retried with a higher limit.
_LARGE_JSON_OPTIONS = "map('maxStringLen', '2000000000', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_PARSE_JSON_EXPR = f"""coalesce(
    try_parse_json(_json),
    IF(octet_length(_json) > 20000000, from_json(_json, 'variant', {_LARGE_JSON_OPTIONS}), NULL),
    IF(octet_length(_json) > {40 << 20}, raise_error('JSON of over 40 MiB is broken or too large'), NULL))"""


@dataclass(frozen=True)
class Json:
    """A JSON path into a VARIANT expression, e.g. ``Json("record")["user"]["login"].text``.

    Keys are case-sensitive. Accessors evaluate to null on a missing path or a type mismatch. Set
    ``spelled`` for both parsing and extraction to preserve the original formatting of numbers.
    """

    root: str
    path: str = "$"
    spelled: bool = False
    depth: int = 0

    def __getitem__(self, step: str | int) -> Json:
        if isinstance(step, int):
            return replace(self, path=f"{self.path}[{step}]")
        if '"' in step:
            return self.rooted_at(f"try_element_at({self.members}, {literal(step)})")
        return replace(self, path=f'{self.path}["{step}"]')

    def at(self, dotted_path: str) -> Json:
        """Resolve a dot-separated key path. An empty path returns the current node."""
        node = self
        for key in filter(None, dotted_path.split(".")):
            node = node[key]
        return node

    def rooted_at(self, variant_expr: str) -> Json:
        """Return a path rooted at another VARIANT expression derived from the same document."""
        return replace(self, root=variant_expr, path="$")

    def parse(
        self,
        json_text: str,
        extract: Callable[[Json], str] = lambda document: document.value,
    ) -> str:
        """Parse JSON text once and apply ``extract`` to the result. Invalid JSON yields null.

        A VARIANT is limited to 128 MiB. A parse failure fails the job if the input is large enough to have hit that limit.
        """
        # Spark ignores content after the first value, so wrap the input in an array with a sentinel to detect it.
        wrapped = f"concat('[', {json_text}, ',\"end\"]')"
        parsed = let(
            "_json",
            _mark_numbers(wrapped) if self.spelled else wrapped,
            _PARSE_JSON_EXPR,
        )
        pair = self._variable()
        return let(
            pair.root,
            parsed,
            f"IF({pair[1].cast('string')} = 'end', {extract(pair[0])}, NULL)",
        )

    def cast(self, ddl: str) -> str:
        return f"try_variant_get({self.root}, {literal(self.path)}, {literal(ddl)})"

    @property
    def value(self) -> str:
        """The VARIANT at this path. A JSON null is a value; only a missing path is SQL null."""
        return self.root if self.path == "$" else self.cast("variant")

    @property
    def text(self) -> str:
        """The value as a string: strings are unchanged, JSON null becomes SQL null, and other values become JSON text."""
        string_expr = self.cast("string")
        if not self.spelled:
            return string_expr
        unmarked = (
            f"trim(LEADING '{_NUMBER_MARKER}' FROM {_unmark_numbers(string_expr)})"
        )
        return f"IF(contains({string_expr}, '{_NUMBER_MARKER}'), {unmarked}, {string_expr})"

    @property
    def json(self) -> str:
        """The value as compact JSON with sorted object keys."""
        compact = f"to_json({self.value})"
        return _unmark_numbers(compact) if self.spelled else compact

    @property
    def entries(self) -> str:
        return self.cast("array<variant>")

    @property
    def members(self) -> str:
        return self.cast("map<string,variant>")

    @property
    def entry_count(self) -> str:
        return f"array_size({self.cast('array<struct<>>')})"

    @property
    def member_count(self) -> str:
        return f"array_size(map_keys({self.cast('map<string,struct<>>')}))"

    @property
    def exists(self) -> str:
        """Whether the key is present, even with a null value."""
        return f"({self.value} IS NOT NULL)"

    @property
    def is_set(self) -> str:
        return f"({self.cast('string')} IS NOT NULL)"

    @property
    def is_object(self) -> str:
        return f"({self.cast('struct<>')} IS NOT NULL)"

    @property
    def has_members(self) -> str:
        """Whether the value is a non-empty object."""
        return f"coalesce({self.member_count} > 0, FALSE)"

    @property
    def is_list(self) -> str:
        return f"({self.entry_count} IS NOT NULL)"

    @property
    def is_text(self) -> str:
        # Strings are the only JSON values that Spark will cast to binary.
        is_string = f"{self.cast('binary')} IS NOT NULL"
        if self.spelled:
            return f"({is_string} AND NOT startswith({self.cast('string')}, '{_NUMBER_MARKER}'))"
        return f"({is_string})"

    @property
    def is_number(self) -> str:
        return f"coalesce(NOT {self.is_text} AND {self.text} RLIKE '^[-0-9]', FALSE)"

    def texts_of(self, key: str) -> str:
        """Extract ``key`` as a string from each array element. Spark does this without copying the elements."""
        return f"{self.cast(f'array<struct<{ident(key)}:string>>')}.{ident(key)}"

    def map_entries(
        self, extract: Callable[[Json], str], *, wrap_single: bool = False
    ) -> str:
        """Apply ``extract`` to each array element. ``wrap_single`` treats a single value as a one-element array."""
        entries = self.entries
        if wrap_single:
            is_single = f"{self.is_set} AND {self.member_count} IS DISTINCT FROM 0"
            entries = f"coalesce({entries}, IF({is_single}, array({self.value}), NULL))"
        entry = self._variable()
        return f"transform({entries}, {entry.root} -> {extract(entry)})"

    def first_where(self, predicate: Callable[[Json], str]) -> Json:
        """Return the first array element that matches ``predicate``."""
        entry = self._variable()
        return self.rooted_at(
            f"get(filter({self.entries}, {entry.root} -> {predicate(entry)}), 0)"
        )

    def map_members(
        self,
        extract: Callable[[Json], str],
        *,
        keep_key: Callable[[str], str] | None = None,
    ) -> str:
        """Convert the object to a map, applying ``extract`` to each value and optionally filtering by ``keep_key``."""
        member = self._variable()
        key = f"{member.root}_key"
        members = self.members
        if keep_key:
            members = (
                f"map_filter({members}, ({key}, {member.root}) -> {keep_key(key)})"
            )
        return (
            f"transform_values({members}, ({key}, {member.root}) -> {extract(member)})"
        )

    def _variable(self) -> Json:
        return replace(self, root=f"_v{self.depth}", path="$", depth=self.depth + 1)


RECORD = Json("record")
"""The column in which readers store each source record."""

VERBATIM_RECORD = Json("record", spelled=True)


def mask_scalars(json_text: str) -> str:
    """Replace every scalar in valid JSON text with 1, so records with the same structure compare equal."""
    return f"regexp_replace({json_text}, {literal(_NEXT_SCALAR)}, '$1 1')"


def drop_members(json_text: str, key_prefix: str, placeholder_key: str) -> str:
    """Drop object members whose key starts with ``key_prefix`` or whose value is a placeholder object.

    Applies at every depth and requires compact JSON. A dropped member may contain up to 12 levels of nesting.
    """
    content_pattern = rf'(?:{_STRING}|[^"\[\]{{}}]++)*+'
    for _ in range(12):
        content_pattern = (
            rf'(?:{_STRING}|[^"\[\]{{}}]++|[\[{{]{content_pattern}[\]}}])*+'
        )
    value_pattern = rf'(?:{_STRING}|[\[{{]{content_pattern}[\]}}]|[^",\[\]{{}}]++)'
    member_pattern = rf'(?:(?="\Q{key_prefix}\E){_STRING}:{value_pattern}|{_STRING}:\{{"\Q{placeholder_key}\E":{content_pattern}\}})'
    partially_pruned = (
        f"regexp_replace({json_text}, {literal(f',{member_pattern}')}, '')"
    )
    return f"regexp_replace({partially_pruned}, {literal(rf'(?<=[{{]){member_pattern},?')}, '')"


def nesting_depth(json_text: str) -> str:
    """Compute the maximum nesting depth of objects and arrays in valid JSON text."""
    non_bracket_pattern = literal(rf'{_STRING}|[^"\[\]{{}}]++')
    brackets = f"split(regexp_replace({json_text}, {non_bracket_pattern}, ''), '')"
    level = "so_far.level + IF(bracket IN ('[', '{'), 1, -1)"
    return (
        f"aggregate({brackets}, named_struct('level', 0, 'deepest', 0), (so_far, bracket) -> "
        f"named_struct('level', {level}, 'deepest', greatest(so_far.deepest, {level}))).deepest"
    )


def _mark_numbers(json_text: str) -> str:
    """Encode numbers that VARIANT would reformat as marker-prefixed strings.

    Distinguishing numbers from string contents is slow, so a cheap precheck skips the rewrite when possible.
    """
    replacement = literal(f'$1"{_NUMBER_MARKER}$2"')
    marked = (
        f"regexp_replace({json_text}, {literal(_NEXT_UNSTABLE_NUMBER)}, {replacement})"
    )
    return f"IF({json_text} RLIKE {literal(_UNSTABLE_NUMBER_PRECHECK)}, {marked}, {json_text})"


def _unmark_numbers(json_text: str) -> str:
    return f"regexp_replace({json_text}, {literal(_MARKED_NUMBER)}, '$1')"
