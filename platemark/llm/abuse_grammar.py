"""A weighted finite-state grammar for abuse detection, composed of five small transducers.

Each transducer reads a token class, emits a token class and scales the token's weight. The first
two detect insults and threats; the others adjust the weight for the target, negation and reported
speech.
"""

from collections.abc import Callable, Hashable
from typing import NamedTuple

# Token classes. A LINK token, such as a copula, article or intensifier, does not break a match.
OTHER = "other"
LINK = "link"
PAUSE = "pause"
QUOTE = "quote"
SELF = "self"
YOU = "you"
AT_YOU = "at_you"
THEM = "them"
NOT = "not"
SAY = "say"
INTENT = "intent"
HARM = "harm"
INSULT = "insult"
TOKEN_CLASSES = (
    OTHER,
    LINK,
    PAUSE,
    QUOTE,
    SELF,
    YOU,
    AT_YOU,
    THEM,
    NOT,
    SAY,
    INTENT,
    HARM,
    INSULT,
)

# Classes emitted by the insult and threat transducers for the token that completes a match.
ABUSE, THREAT = "abuse", "threat"

# Vocabulary of the closed token classes in English, German, French and Spanish, split by language.
CLASS_WORDS = {
    LINK: """a an the am is are was were be been m re s so such very really just total complete
        absolute utter little big damn fucking to all go do does did wo ca
        ein eine bin bist ist sind seid total
        un une suis es est êtes sont ne n très vraiment sale
        una soy eres son sois muy""",
    PAUSE: """, : ( ) but because although however
        aber weil sondern
        mais parce
        pero porque sino""",
    QUOTE: '" “ ” „ « »',
    SELF: """i we
        ich wir
        je nous
        yo nosotros""",
    YOU: """you your yourself yourselves
        du ihr
        tu toi vous
        tú usted vosotros""",
    AT_YOU: """dich euch
        te""",
    THEM: """he she they him her them people
        ihn ihnen
        il ils eux
        él ella ellos""",
    NOT: """not never nobody hardly cannot
        nicht nie niemals kein keine
        pas jamais
        no nunca""",
    SAY: """said says told wrote writes called calls claimed shouted yelled according
        sagte sagt nannte schrieb
        dit écrit traité
        dijo dice llamó escribió""",
    INTENT: """will ll shall should gonna going want wanna
        werde werden
        vais allons
        voy vamos""",
    HARM: """kill murder shoot stab strangle hurt punch hang
        töten umbringen erschießen
        tuer frapper
        matar golpear""",
}


class Transducer(NamedTuple):
    """A transducer whose ``step`` maps (state, class) to (next state, output class, factor)."""

    start: Hashable
    step: Callable[[Hashable, str], tuple[Hashable, str, float]]


def _insult_transition(after_insult: bool, word: str) -> tuple[bool, str, float]:
    """Emit ``ABUSE`` for each insult, with a higher weight for consecutive insults."""
    if word == INSULT:
        return True, ABUSE, 1.25 if after_insult else 1.0
    return after_insult and word == LINK, word, 1.0


def _threat_transition(
    state: tuple[bool, bool, bool], word: str
) -> tuple[tuple, str, float]:
    """Emit ``THREAT`` for intent to harm a target. Clause-initial verbs count as imperatives."""
    has_intent, has_harm, has_target = state
    if word in (PAUSE, QUOTE):
        return (True, False, False), word, 1.0
    if word in (LINK, NOT):
        return state, word, 1.0
    if has_intent and (has_harm and word in (YOU, THEM) or has_target and word == HARM):
        return (False, False, False), THREAT, 3.0
    next_states = {
        INTENT: (True, False, has_target),
        HARM: (has_intent, True, False),
        AT_YOU: (has_intent, False, True),
    }
    return next_states.get(word, (False, False, False)), word, 1.0


def _target_transition(aim: float, word: str) -> tuple[float, str, float]:
    """Weight an insult by its target: highest for second person, lowest for first person."""
    if word in (LINK, NOT, ABUSE):
        return aim, word, aim if word == ABUSE else 1.0
    return {YOU: 2.5, AT_YOU: 2.5, THEM: 2.0, SELF: 0.3}.get(word, 1.0), word, 1.0


def _negation_transition(denied: bool, word: str) -> tuple[bool, str, float]:
    """Downweight negated matches. Negation ends at the next ``OTHER`` token or clause boundary."""
    if word in (ABUSE, THREAT):
        return denied, word, 0.15 if denied else 1.0
    return word == NOT or denied and word not in (OTHER, PAUSE, QUOTE), word, 1.0


def _reported_speech_transition(
    state: tuple[bool, bool, bool], word: str
) -> tuple[tuple, str, float]:
    """Downweight matches inside quotes or after a reporting verb that is not first person."""
    quoted, reported, after_self = state
    factor = 0.3 if word in (ABUSE, THREAT) and (quoted or reported) else 1.0
    reported = reported or word == SAY and not after_self
    return (quoted != (word == QUOTE), reported, word == SELF), word, factor


TRANSDUCERS = (
    Transducer(False, _insult_transition),
    Transducer((True, False, False), _threat_transition),
    Transducer(1.0, _target_transition),
    Transducer(False, _negation_transition),
    Transducer((False, False, False), _reported_speech_transition),
)


def compose(*transducers: Transducer) -> list[dict[str, tuple[int, float]]]:
    """Compose the transducers in order into one transition table, with initial state 0.

    The table maps each reachable state and token class to the next state and a weight. The weight
    is the product of the factors, or 0 if the token does not complete a match.
    """
    states = [tuple(transducer.start for transducer in transducers)]
    state_ids = {states[0]: 0}
    arcs = []
    for state in states:
        outgoing = {}
        for input_class in TOKEN_CLASSES:
            word, weight, next_state = input_class, 1.0, ()
            for transducer, substate in zip(transducers, state):
                substate, word, factor = transducer.step(substate, word)
                weight = weight * factor
                next_state = (*next_state, substate)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            outgoing[input_class] = state_ids[next_state], (
                weight if word in (ABUSE, THREAT) else 0.0
            )
        arcs.append(outgoing)
    return arcs
