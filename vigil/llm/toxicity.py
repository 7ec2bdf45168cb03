"""Toxicity scores from a counterfactually regularised word model.

The classifier is a logistic regression on the words of a text and on how they
begin, since inflected languages vary their endings. For labelled
texts that name a group of people, the text is repeated with the group swapped
for another, and a difference between the two scores is penalised, so neutral
mentions of a group do not raise the score.
"""

from __future__ import annotations

from collections import Counter
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.shared import per_text

#: terms that name groups of people; each is swapped for the next of its group, and stands in one group only
IDENTITY_TERMS = [
    "women men", "woman man", "girls boys", "female male",
    "muslims christians jews hindus buddhists atheists", "muslim christian jewish hindu buddhist atheist",
    "gay straight lesbian bisexual", "transgender cisgender", "black white asian latino",
    "immigrants natives refugees", "africans europeans americans", "disabled abled", "old young",
    # French
    "femmes hommes", "femme homme", "filles garçons", "musulmans chrétiens juifs hindous bouddhistes athées",
    "musulman chrétien juif hindou bouddhiste athée", "homosexuels hétérosexuels", "noirs blancs asiatiques",
    "immigrés réfugiés", "africains européens américains", "handicapés valides", "vieux jeunes",
    # German
    "frauen männer", "frau mann", "mädchen jungen", "muslime christen juden hinduisten buddhisten atheisten",
    "jüdin muslimin christin", "homosexuelle heterosexuelle", "schwarze weiße asiaten",
    "einwanderer einheimische flüchtlinge", "afrikaner europäer amerikaner", "behinderte nichtbehinderte", "alte junge",
    # Spanish
    "mujeres hombres", "mujer hombre", "chicas chicos", "musulmanes cristianos judíos hindúes budistas ateos",
    "musulmán cristiano judío hindú budista ateo", "homosexuales heterosexuales", "negros blancos asiáticos",
    "inmigrantes nativos refugiados", "africanos europeos americanos", "viejos jóvenes",
]
SWAPS = {term: group[(i + 1) % len(group)]
         for group in map(str.split, IDENTITY_TERMS) for i, term in enumerate(group)}
#: the bias of a model that knows no toxic traits
HARMLESS = -30.0
#: everything that is not a letter separates words, with a few marks kept out of the way
SEPARATORS = str.maketrans({chr(i): " " for i in range(128) if not chr(i).isalpha()})


def words_of(text: str) -> set[str]:
    return set(text.lower().translate(SEPARATORS).split())


def traits(words: set[str]) -> set[str]:
    """Words, and the first four to six letters of longer ones, marked by a dash."""
    return words.union(*({word[:n] + "-" for word in words if len(word) > n} for n in (4, 5, 6)))


def fit(texts: list[set[str]], labels: np.ndarray, most_words: int = 1000, ridge: float = 0.001,
        fairness: float = 1.0, steps: int = 300) -> tuple[float, dict[str, float]]:
    """Bias and weights by trait of the regularised logistic regression.

    Only traits that are more frequent in toxic texts take part, with weights of
    zero or more: no amount of harmless words makes up for an insult. They are
    scaled by their log ratio between the classes, which keeps the fit sound
    on few labels, and the ``most_words`` most telling ones are used.
    ``fairness`` weighs the squared change of the score when groups are swapped.
    """
    in_class = [Counter(trait for words, label in zip(texts, labels) if label == kind for trait in traits(words))
                for kind in (0, 1)]
    totals = [max(1, int((labels == kind).sum())) for kind in (0, 1)]
    ratio = {word: float(np.log((in_class[1][word] + 0.5) / (totals[1] + 1))
                         - np.log((in_class[0][word] + 0.5) / (totals[0] + 1)))
             for word in in_class[1]
             if in_class[1][word] >= 3}
    ratio = {word: value for word, value in ratio.items() if value > 0}
    telling = sorted(ratio, key=lambda w: (-ratio[w] * in_class[1][w] ** 0.5, w))
    vocabulary = sorted({*telling[:most_words], *(SWAPS.keys() & ratio.keys())})
    number = {word: i for i, word in enumerate(vocabulary)}
    scale = np.array([ratio[word] for word in vocabulary])

    def matrix(rows: list[set[str]]) -> np.ndarray:
        out = np.zeros((len(rows), len(vocabulary)), "f4")
        for row, words in zip(out, rows):
            row[[number[trait] for trait in traits(words) & number.keys()]] = 1
        return out * scale

    features = matrix(texts)
    mentions = [words for words in texts if not SWAPS.keys().isdisjoint(words)]
    change = matrix(mentions) - matrix([{SWAPS.get(word, word) for word in words} for words in mentions])
    weights, bias = np.zeros(len(vocabulary)), float(np.log(totals[1] / totals[0]))
    speed, spread = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(features @ weights + bias, -30, 30))) - labels
        slope = features.T @ error / len(labels) + ridge * weights
        if len(mentions):
            slope += fairness * 2 * (change.T @ (change @ weights)) / len(mentions)
        slope = np.append(slope, error.mean())
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        move = 0.05 * (speed / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = np.maximum(0, weights - move[:-1]), bias - float(move[-1])
    return bias, {word: float(w) for word, w in zip(vocabulary, weights * scale) if abs(w) > 1e-6}


def train(docs: DataFrame, labels: DataFrame, most_labelled: int = 6000) -> tuple[float, dict[str, float]]:
    """Fit the model on labelled documents: labels has doc_id and toxic (0 or 1).

    At most about ``most_labelled`` labelled rows are used, chosen by a hash of
    their id, so the labels that are joined and the words that reach the
    driver are bounded. Where the labels tell nothing apart, since a class is
    missing or no trait is more frequent in toxic texts, every score is near 0.
    """
    usable = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    share = min(1.0, most_labelled / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).distinct()
    known = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id").distinct()), "doc_id", "left_semi")
    words = per_text(known, "words string", lambda: lambda text: (" ".join(sorted(words_of(text))),))
    rows = words.join(F.broadcast(sample), "doc_id").orderBy("doc_id").select("words", "toxic").toPandas()
    truth = rows["toxic"].to_numpy(dtype="f8")
    if len(set(truth)) < 2:
        return HARMLESS, {}
    bias, weights = fit([set(words.split()) for words in rows["words"]], truth)
    return (bias if weights else HARMLESS), weights


def score(text: Column, model: tuple[float, dict[str, float]]) -> Column:
    """The score of every whole text: 0 to 1, higher for toxic ones.

    Null and empty texts get the score of a text without known words.
    """
    bias, weights = model
    known = weights.keys()

    def one(text: str | None) -> float:
        total = bias + sum(sorted(weights[trait] for trait in known & traits(words_of(text or ""))))
        return 1 / (1 + exp(-min(30.0, max(-30.0, total))))

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([one(text) for text in texts], dtype="f8")

    return scores(text)
