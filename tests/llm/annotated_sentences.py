"""Evaluation sentences for the tagger, written independently of its training phrases.

All sentences are synthetic. Person names are annotated with square brackets.
"""

import re

_ANNOTATED_TEXT = """\
[Helen Prakash] joined the audit committee in March.
The parcel was left with [Tobias Wendt] next door.
According to [Ingrid Solheim], the ferry to Bergen runs late on Sundays.
Please forward the invoice to [Carlos Etxeberria] before Friday.
Judge [Abernathy] adjourned the hearing, and [Abernathy] later recused herself.
Our thanks go to [Mei Ling] and [Patrick Obuya] for the figures.
[Sofia Marchetti], 34, was born in Turin.
The report that [Dmitri Volkov] filed with Interpol was never read.
I had lunch with [Fatima Zahrani] near Central Park.
Nurse [Kowalczyk] took the readings at noon.
Hello [Gwen], the build is green again.
[George Whitlock] and his sister [Anna] own the bakery on Mill Lane.
When [Noor Haddad] resigned, the board asked [Haddad] to stay until June.
Photograph by [Lucas Ferreira] for the Evening Standard.
The keys are with Mrs [Oyelaran] on the third floor.
[Yuki Tanabe] told reporters that Toyota would not comment.
Ask [Priya] whether the Berlin office is open.
The goal was scored by [Mbeki] in the second half.
Best wishes, [Rachel Stein]
Professor [Lindqvist] teaches Linear Algebra on Mondays.
[Oliver Brandt] has been appointed head of Human Resources.
It was [Emma] who found the leak.
The tenant, [Samuel Achterberg], owes two months of rent.
[Thandiwe Dlamini] works for the World Bank.
Dear Customer, your order has shipped.
Dear Hiring Manager, I am writing about the vacancy.
Contact Technical Support if the light stays red.
The Golden Gate Bridge was closed on Tuesday.
New York and San Francisco have the highest rents.
Microsoft said that Windows would be updated in October.
She studied at Leiden University and moved to South Africa.
Hello World is the first program in Chapter Two.
The Supreme Court will hear the case after Easter.
Open the File menu and choose Save As.
Flights from Hong Kong to Buenos Aires were cancelled.
Thanks to Python and Apache Spark, the job ran overnight.
The Red Cross sent tents to Northern Italy.
Kind regards, Customer Service
Mount Kenya is visible from the Rift Valley.
Prices rose sharply. Analysts blamed the weather.
"""


def annotated_sentences():
    """Yield ``(text, offsets)``: each sentence without brackets, and the start offset of every word in a name."""
    for line in _ANNOTATED_TEXT.splitlines():
        offsets = {
            name.start() - 2 * name_index + word.start()
            for name_index, name in enumerate(re.finditer(r"\[(.*?)\]", line))
            for word in re.finditer(r"\S+", name[1])
        }
        yield re.sub(r"[][]", "", line), offsets


def precision_and_recall(tagger):
    """Compute the tagger's word-level precision and recall on person names."""
    true_positives = num_predicted = num_expected = 0
    for text, expected in annotated_sentences():
        spans = tagger.tag([text])[0]
        predicted = {
            start + word.start()
            for _, start, end, _ in spans
            for word in re.finditer(r"\S+", text[start:end])
        }
        true_positives = true_positives + len(predicted & expected)
        num_predicted = num_predicted + len(predicted)
        num_expected = num_expected + len(expected)
    return true_positives / max(num_predicted, 1), true_positives / num_expected
