"""Handwritten PII test cases, independent of the tagger's training data generators. All personal data is fictitious.

Entities are annotated as ``[[type value]]``.
"""

import re

_ANNOTATED_TEXT = """
Dear [[name Maria Gonzalez]], thank you for your order of 3 March.
Hello, my name is [[name Peter Okafor]] and I would like to cancel.
The lease was signed by [[name Hannah Lindqvist]] on behalf of the tenants.
Kind regards, [[name Tomas Novak]]
Patient name: [[name Aisha Rahman]], ward 4.
We spoke to [[name Dr. Helen Whitaker]] after the hearing.
Yesterday [[name John Carter]] moved to another town.
Send the parcel to [[address 221 Baker Street]] before noon.
She lives at [[address 1600 North Maple Ave]] with her sister.
Our office is at [[address 45 Ocean Boulevard]], second floor.
Die Wohnung liegt in der [[address Gartenstraße 12]] in Bonn.
Il habite au [[address 8 rue Lafayette]] depuis mars.
You can reach me on [[phone (415) 555-0132]] after six.
Call [[phone 415.555.0188]] to book a table.
Her landline is [[phone 020 7946 0321]], evenings only.
Tel. [[phone 030/5550123]] oder per Post.
Mon numéro est le [[phone 06 39 98 12 34]] en semaine.
Text [[phone +44 7700 900456]] for a quote.
Write to [[email j.smith+shop@mail.example.com]] for details.
The login came from [[ip 203.0.113.77]] at night.
His social security number is [[account 078-05-1120]], he said.
Pay into [[account DE89370400440532013000]] by Friday.
Pay into [[account GB29 NWBK 6016 1331 9268 19]] by Friday.
The card [[card 4111 1111 1111 1112]] was declined.
The United Nations met in New York on 12 May 2021.
Python 3.12.1 was released with 412 fixes.
If N <= M+4, the result is x[i-1] + 2**31 - 1.
for i in range(0, 100, 5): total += values[i] * 0.25
@property def size(self): return len(self._items)
The budget rose from 1,250,000 to 3,400,000 between 2015-2020.
See Chapter 7, Figure 3.2 and pages 114-131.
Dear Sir or Madam, the Annual General Meeting is at 14:30.
Order 88213 weighs 12.5 kg and measures 40 x 60 x 20 cm.
The error code 0x80070005 means Access Denied.
"""


def _parse_case(line: str) -> tuple[str, list[tuple[str, int, int]]]:
    prefix, *match_parts = re.split(r"\[\[(\w+) (.*)\]\]", line)
    entity_type, value, suffix = match_parts or ("", "", "")
    return prefix + value + suffix, [
        (entity_type, len(prefix), len(prefix + value))
    ] * bool(match_parts)


CASES = list(map(_parse_case, _ANNOTATED_TEXT.strip().splitlines()))
