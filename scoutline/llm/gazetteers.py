"""Short word lists used to score whether a span is PII. All entries are lowercase."""

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """
    alice amanda ana andreas andrew anna anne anthony antonio barbara bob brian carlos carmen
    catherine charles christopher claire daniel david elena elizabeth emily emma francisco george
    hans helen isabel jacques james jane javier jean jennifer jessica john josé joseph juan julia
    karen kevin klaus laura linda lisa lucas luis manuel maria maría marie mark mary matthew michael
    michel miguel monika nancy nicolas olivia patricia paul pedro peter philippe pierre richard
    robert sabine sandra sarah sophie stefan steven susan thomas ursula william wolfgang
""".split()

# Common family names in the same languages.
FAMILY_NAMES = """
    anderson becker bernard brown clark davis doe dubois dupont durand fernández fischer garcia
    garcía gómez gonzalez gonzález harris hernandez hoffmann jackson johnson jones lee lefebvre
    leroy lewis lopez lópez martin martinez martínez meyer miller moore moreau müller nguyen patel
    pérez petit robinson rodriguez rodríguez sánchez schmidt schneider schulz smith taylor thompson
    wagner walker weber white williams wilson
""".split()

# Street suffixes in English addresses.
STREET_TYPES = (
    "avenue ave boulevard blvd court drive lane place road rd street st way".split()
)

# Common top-level domains, and file extensions that can be mistaken for one, as in logo@2x.png.
MAIL_DOMAINS = (
    "at au be br ca ch co com de edu es eu fr gov io it mx net nl org uk us".split()
)
FILE_TYPES = "css gif jpeg jpg js png svg webp".split()

# Calling codes of large countries, and the issuer prefixes of the major card networks.
CALLING_CODES = "1 7 31 32 33 34 39 41 43 44 49 52 54 55 61 81 86 91".split()
CARD_PREFIXES = "4 34 35 37 51 52 53 54 55 62 65 6011".split()

# Prefixes of IP addresses that are not PII: unspecified, loopback and network masks.
NON_PII_IP_PREFIXES = "0. 127. 255.".split()

# Context keywords that indicate each PII type.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel e-mail email mail mailto reach write",
    "ip": "address client host ip login",
    "card": "amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone reach tel telefon teléfono telephone tél téléphone",
    "ssn": "security social ssn",
    "iban": "account bank compte cuenta iban konto",
    "birth_date": "birth birthday born dob geboren nacido né née",
    "address": "address adresse dirección live lives ship",
    "name": "author contact dear dr frau herr madame monsieur mr mrs ms name señor señora signed",
}

# Context keywords that indicate a number or name does not refer to a person.
NEGATIVE_CONTEXT_KEYWORDS = (
    "build chapter invoice isbn order part ref release serial sku tracking version"
)
