"""Pitman-Yor restaurants over the characters of words.

A restaurant is a context, the last characters seen; its dishes are the
characters that follow. Customers who sit down at a new table order their dish
from the parent restaurant, whose context is one character shorter, so rare
contexts share what their parents know. The table counts are sampled.

Characters are mapped to 64 symbols, which bounds the number of restaurants
whatever the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Symbol 0 marks a word's edges, 1 to 62 are the commonest characters, 63 is any other.
SYMBOLS, OTHER = 64, 63
#: Characters of context in the largest restaurants.
ORDER = 3
_CODE_POINTS = 0x110000


def summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the weights of each."""
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, weights=weights, minlength=len(found)).astype(float)


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Sample at how many tables the customers of each dish sit.

    ``fresh`` is the weight of a new table for the dish. Customers come in one by
    one while they are few, then in parties of a sixteenth of those seated, in
    which the chance of a new table hardly changes.
    """
    tables = (customers > 0).astype(float)
    at = np.flatnonzero(customers > 1)
    seated = 1
    while len(at):
        party = np.minimum(max(1, seated // 16), customers[at] - seated).astype(np.int64)
        chance = fresh[at] / (fresh[at] + np.maximum(seated - discount * tables[at], 1e-9))
        tables[at] += rng.binomial(party, chance)
        seated += max(1, seated // 16)
        at = at[customers[at] > seated]
    return tables


@dataclass
class Restaurants:
    """All restaurants of one context length: dishes by (context, symbol), and totals by context."""

    discount: float
    strength: float
    dishes: np.ndarray
    customers: np.ndarray
    tables: np.ndarray

    def __post_init__(self):
        self.contexts, self.all_customers = summed(self.dishes // SYMBOLS, self.customers)
        self.all_tables = summed(self.dishes // SYMBOLS, self.tables)[1]

    def chance(self, dishes: np.ndarray, parent: np.ndarray) -> np.ndarray:
        """Chance of each dish in its context, given its chance in the parent context."""
        if not len(self.dishes):
            return parent
        at = np.minimum(np.searchsorted(self.dishes, dishes), len(self.dishes) - 1)
        own = np.where(self.dishes[at] == dishes, self.customers[at] - self.discount * self.tables[at], 0.0)
        of = np.minimum(np.searchsorted(self.contexts, dishes // SYMBOLS), len(self.contexts) - 1)
        fresh = self.strength + self.discount * self.all_tables[of]
        mixed = (own + fresh * parent) / (self.all_customers[of] + self.strength)
        return np.where(self.contexts[of] == dishes // SYMBOLS, mixed, parent)


def character_chance(levels: list[Restaurants], dishes: np.ndarray) -> np.ndarray:
    """Chance of the last symbol of each dish after the symbols before it. ``levels`` go from no context up."""
    chance = np.full(len(dishes), 1.0 / SYMBOLS)
    for order, level in enumerate(levels):
        chance = level.chance(dishes % SYMBOLS ** (order + 1), chance)
    return chance


def sample_restaurants(
    dishes: np.ndarray, customers: np.ndarray, before: list[Restaurants] | None, rng: np.random.Generator, strength: float = 1.0
) -> list[Restaurants]:
    """One Gibbs sweep: reseat the customers of every level, from the longest contexts down.

    A level's tables are the next one's customers. What the parents serve is taken
    from the state ``before``; the first sweep seats each dish at one table.
    """
    levels = []
    for order in range(ORDER, -1, -1):
        singles, pairs = (customers == 1).sum(), (customers == 2).sum()
        discount = float(np.clip(singles / max(1, singles + 2 * pairs), 0.1, 0.9))
        tables = np.minimum(customers, 1.0)
        if before:
            old = before[order]
            parent = character_chance(before[:order], dishes % SYMBOLS**order if order else dishes) if order else np.full(len(dishes), 1.0 / SYMBOLS)
            of = np.minimum(np.searchsorted(old.contexts, dishes // SYMBOLS), len(old.contexts) - 1)
            tables = seat(customers, (strength + discount * old.all_tables[of]) * parent, discount, rng)
        levels.append(Restaurants(discount, strength, dishes, customers, tables))
        if order:
            dishes, customers = summed(dishes % SYMBOLS**order, tables)
    return levels[::-1]


@dataclass
class Spelling:
    """How words are spelled: the symbols of characters, and the restaurants over them."""

    symbol_of: np.ndarray
    levels: list[Restaurants]

    @staticmethod
    def symbols(characters: list[int]) -> np.ndarray:
        """Symbols by code point, the given characters having one each."""
        table = np.full(_CODE_POINTS, OTHER, dtype=np.uint8)
        table[characters[: OTHER - 1]] = np.arange(1, 1 + len(characters[: OTHER - 1]))
        return table


def spelled(words: list[str], symbol_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The dishes that ``words`` consist of, the word of each, and every word's number of characters without a symbol."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    word = np.repeat(np.arange(len(words)), sizes)
    symbols = symbol_of[codes]
    padded = np.zeros(len(codes) + (ORDER + 1) * len(words), dtype=np.int64)
    padded[np.arange(len(codes)) + ORDER + (ORDER + 1) * word] = symbols
    dishes = np.zeros(len(padded) - ORDER if len(padded) else 0, dtype=np.int64)
    for k in range(ORDER + 1):
        dishes = dishes * SYMBOLS + padded[k : len(padded) - ORDER + k] if len(padded) else dishes
    # A word of n characters has n + 1 dishes; between words lie ORDER places that start in the padding.
    ends = np.cumsum(sizes + 1)
    owner = np.repeat(np.arange(len(words)), sizes + 1)
    return dishes[np.arange(int(ends[-1]) if len(words) else 0) + ORDER * owner], owner, np.bincount(word[symbols == OTHER], minlength=len(words))


def word_chance(spelling: Spelling, words: list[str]) -> np.ndarray:
    """The chance that a new word is spelled like each of ``words``."""
    dishes, owner, others = spelled(words, spelling.symbol_of)
    found, at = np.unique(dishes, return_inverse=True)
    logs = np.log(character_chance(spelling.levels, found))[at]
    return np.exp(np.maximum(np.bincount(owner, weights=logs, minlength=len(words)) - others * np.log(_CODE_POINTS), -600.0))
