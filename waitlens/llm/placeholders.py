"""Normalise texts to templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waitlens.llm import tokens

# Template token types, followed by intermediate types used only to parse compound numbers and units.
(
    _LITERAL,
    _NUMBER,
    _NAME,
    _LENGTH,
    _MASS,
    _TIME,
    _VOLUME,
    _MONEY,
    _SPEED,
    _AREA,
    _HEAT,
    _ENERGY,
    _DATA,
) = range(13)
_ONES, _TEENS, _TENS, _SCALE, _AND, _PER = range(13, 19)

# Common English sentence starters, which are not treated as names when capitalised.
_SENTENCE_STARTERS = (
    "a after an at each find for he how if in it of on she that the then there they this to what when where "
    "which who why"
)
# Words used in spelled-out English numbers and rates.
_NUMBER_WORDS = {
    _ONES: "one two three four five six seven eight nine",
    _TEENS: "zero ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen",
    _TENS: "twenty thirty forty fifty sixty seventy eighty ninety",
    _SCALE: "dozen hundred thousand million billion trillion",
    _AND: "and",
    _PER: "per",
}
# (unit names, unit symbols) for each quantity. Names also match with a plural "s".
_UNITS = {
    _LENGTH: (
        "meter metre inch inches foot feet yard mile",
        "nm mm cm dm m km ft yd mi",
    ),
    _MASS: ("gram gramme ton tonne ounce pound", "mg g kg t oz lb lbs"),
    _TIME: (
        "second minute hour day week month year decade",
        "ms s sec secs min mins h hr hrs yr yrs",
    ),
    _VOLUME: (
        "liter litre teaspoon tablespoon cup pint quart gallon",
        "ml cl dl l tsp tbsp pt qt gal",
    ),
    _MONEY: ("cent dollar euro yen yuan rupee peso franc pence", "usd eur gbp jpy"),
    _SPEED: ("knot", "mph kph kmh"),
    _AREA: ("acre hectare", "ha sqft sqm"),
    _HEAT: ("celsius fahrenheit kelvin", "c f k"),
    _ENERGY: ("joule calorie watt", "j kj cal kcal w kw mw wh kwh"),
    _DATA: ("bit byte", "kb mb gb tb"),
}
# SI prefixes allowed on any unit name.
_PREFIXES = ("", "micro", "milli", "centi", "deci", "kilo", "mega", "giga", "tera")

_UNIT_NAMES = {
    quantity: " ".join(
        prefix + name + plural
        for prefix in _PREFIXES
        for name in names.split()
        for plural in ("", "s")
    )
    for quantity, (names, _) in _UNITS.items()
}
_UNIT_SYMBOLS = {quantity: symbols for quantity, (_, symbols) in _UNITS.items()}
_ATTACHED_UNIT_PATTERN = (
    rf"(?i)(\d)({'|'.join(' '.join(_UNIT_SYMBOLS.values()).split())})\b"
)


@dataclass(frozen=True)
class Templates:
    """Tokenised texts, with each token's lower-cased hash in `values` and placeholder type (or 0) in `types`."""

    values: np.ndarray
    types: np.ndarray
    per_text: np.ndarray

    def canonical(self) -> np.ndarray:
        """Return the token hashes, with each placeholder replaced by its type."""
        return np.where(self.types == _LITERAL, self.values, self.types)


@dataclass(frozen=True)
class _Lexicon:
    """A lookup table from word hash to token type."""

    hashes: pa.Array
    types: np.ndarray

    @classmethod
    def of(cls, words_by_type: dict[int, str]) -> _Lexicon:
        words = tokens.split_normalized_words(pa.array(words_by_type.values()))
        return cls(
            pa.array(words.hashes()),
            np.repeat(list(words_by_type), words.per_text).astype(np.uint8),
        )

    def look_up(self, word_hashes: np.ndarray, default_types: np.ndarray) -> np.ndarray:
        indices = (
            pc.index_in(word_hashes, value_set=self.hashes).fill_null(-1).to_numpy()
        )
        return np.where(indices < 0, default_types, self.types[indices])


_WORD_LEXICON = _Lexicon.of(
    {_LITERAL: _SENTENCE_STARTERS, **_NUMBER_WORDS, **_UNIT_NAMES}
)
_SYMBOL_LEXICON = _Lexicon.of(_UNIT_SYMBOLS)


def _get_neighbour_types(
    types: np.ndarray, text_ids: np.ndarray, offset: int
) -> np.ndarray:
    """Return the type of the token at `offset` from each token, or `_LITERAL` if that falls outside its text."""
    neighbour_types = np.where(
        np.roll(text_ids, -offset) == text_ids, np.roll(types, -offset), _LITERAL
    )
    neighbour_types[slice(-offset, None) if offset > 0 else slice(-offset)] = _LITERAL
    return neighbour_types


def _merge_compounds(
    types: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the final types and a mask of tokens that continue a compound ("two hundred and five", "km per hour")."""
    prev_types = _get_neighbour_types(types, text_ids, -1)
    next_types = _get_neighbour_types(types, text_ids, 1)
    small_number_types = [_ONES, _TEENS, _TENS]
    is_connector = (types == _AND) & (prev_types == _SCALE)
    is_connector = (is_connector & np.isin(next_types, small_number_types)) | (
        (types == _PER) & (prev_types == _LENGTH) & (next_types == _TIME)
    )
    is_continuation = is_connector | np.roll(is_connector, 1)
    is_continuation |= (prev_types == _TENS) & (types == _ONES)
    is_continuation |= (prev_types == _SCALE) & np.isin(types, small_number_types)
    is_continuation |= (types == _SCALE) & np.isin(
        prev_types, [_NUMBER, _SCALE, *small_number_types]
    )
    is_continuation |= (prev_types == _LENGTH) & (types == _TIME)
    final_types = np.where(
        types < _ONES, types, np.where(types < _AND, _NUMBER, _LITERAL)
    )
    return (
        np.where(
            (types == _LENGTH) & np.roll(is_continuation, -1), _SPEED, final_types
        ),
        is_continuation,
    )


def canonicalise(texts: pa.Array) -> Templates:
    """Tokenise texts and tag numbers (leading digit or spelled out), known units and names (capitalised words).

    Multi-word numbers and speeds are merged into a single token. A symbol such as `m` is tagged as a unit only
    after a number, with or without a space, or as the second part of a speed.
    """
    texts = pc.replace_substring_regex(texts, _ATTACHED_UNIT_PATTERN, r"\1 \2")
    raw_words = tokens.split_words(texts, tokens.alphanumeric)
    normalized_words = tokens.split_normalized_words(texts)
    hashes = normalized_words.hashes()
    text_ids = tokens.segment_ids(normalized_words.per_text)
    first_byte = raw_words.data[raw_words.starts]
    char_width = 1 + (first_byte >= 0xC0).astype(np.intp) + (first_byte >= 0xE0)
    types = np.zeros(len(hashes), np.uint8)
    types[
        raw_words.load(raw_words.starts, char_width)
        != normalized_words.load(normalized_words.starts, char_width)
    ] = _NAME
    types[tokens.is_digit(first_byte)] = _NUMBER
    types = _WORD_LEXICON.look_up(hashes, types)
    for preceding_types in ([_NUMBER, _ONES, _TEENS, _TENS, _SCALE], [_LENGTH]):
        candidates = np.flatnonzero(
            np.isin(_get_neighbour_types(types, text_ids, -1), preceding_types)
        )
        types[candidates] = _SYMBOL_LEXICON.look_up(
            hashes[candidates], types[candidates]
        )

    types, is_continuation = _merge_compounds(types, text_ids)
    starts = np.flatnonzero(~is_continuation)
    continuations = np.flatnonzero(is_continuation)
    group_ids = np.searchsorted(starts, continuations) - 1
    merged_hashes = hashes[starts]
    np.add.at(
        merged_hashes,
        group_ids,
        tokens.mix64(
            hashes[continuations] + (continuations - starts[group_ids]).view(np.uint64)
        ),
    )
    return Templates(
        merged_hashes,
        types[starts].astype(np.uint64),
        np.bincount(text_ids[starts], minlength=len(texts)),
    )
