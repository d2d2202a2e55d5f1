"""Word class lexicons. The PII tagger learns one weight per class, so it generalises across the words in a class."""

WORD_CLASSES = {
    "given": """adam ahmed aisha alan alex ali alice amir amy ana andrea andrew anna anne anton barbara ben brian carl
        carlos carmen catherine charles chen chris claire daniel david diana diego edward elena elizabeth emily emma
        eric eva fatima felix francesco frank george giulia hannah hans hassan helen henry hiroshi ian ibrahim igor
        irina isabel ivan jack james jan jane javier jean jennifer jessica joe john jorge jose joseph juan julia karen
        kate kevin laura linda lisa lucas lucy luis marco margaret maria marie mark martin mary matthew michael miguel
        mohammed monica nadia nancy natalia nicolas olga oliver omar pablo patricia paul pedro peter pierre rahul raj
        rebecca richard robert rosa ruth sam sandra sara sarah simon sophie stefan stephen steve susan thomas tom
        victor wei william yusuf""",
    "title": """mr mrs ms miss mx dr prof professor doctor rev captain sergeant officer senator judge lord lady herr
        frau madame monsieur mme señor señora sra""",
    "greeting": "dear hi hello hey thanks regards sincerely cheers yours",
    "field": "name patient author applicant employee attn cc signed witness owner",
    "relation": """colleague friend brother sister mother father son daughter wife husband partner neighbour uncle aunt
        boss lawyer teacher spokesperson""",
    "approach": "contact ask asked call called met meet thank thanked invited married hired interviewed phoned tell",
    "act": """said says told wrote writes lives lived works worked died replied explained argued added recalled thinks
        believes agreed smiled retired testified who""",
    "link": "by with and for to from",
    "locator": "in at near into across on of",
    "article": "the a an this that these our your their its every",
    "opener": """he she it we they you i but if when while as after before then yesterday today however please there
        what why how so also all some many no yes""",
    "role": """customer customers sir madam sales support team manager director president user users member members
        colleagues friends all everyone reader editor staff admin service services marketing finance security
        management police government officials guest client parents students""",
    "head": """street road avenue lane square park river lake island valley bay city county station airport hospital
        school college university institute museum hotel bank group company inc ltd corp gmbh foundation council court
        union party act license press times news office department centre center church club systems""",
    "modifier": """new old north south east west northern southern central united national international general public
        royal great main high saint san los european american federal open free""",
    "time": """monday tuesday wednesday thursday friday saturday sunday january february march april may june july
        august september october november december christmas""",
    "key": "token key api_key apikey secret password passwd pwd bearer access_token",
    "dial": "phone tel telephone mobile cell fax",
}
WORDS_BY_CLASS = {name: words.split() for name, words in WORD_CLASSES.items()}
CLASS_BY_WORD = {word: name for name, words in WORDS_BY_CLASS.items() for word in words}

SURNAME_SUFFIXES = tuple(
    "son sen ez ski ska ov ova mann berg stein ini elli etti escu ic ley ford oglu awa moto".split()
)
NON_PERSON_SUFFIXES = "tion ment ing ity ware ance ics ism ure ies ers ts al ville burg land stan ia tech soft".split()
