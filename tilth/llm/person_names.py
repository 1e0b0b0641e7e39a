"""Reference data for personal names."""

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        alice amelia anna barbara camille carmen charlotte claire claudia elena elizabeth emily emma
        fatima giulia hannah helen ingrid isabel jane jennifer jessica julia karen katharina laura
        linda lisa lucía margaret maria marie mary monika nathalie olivia patricia priya sabine
        sarah sofia sophie susan ursula
    """.split(),
    (
        "latin",
        "male",
    ): """
        ahmed alejandro andreas andrew anthony carlos charles daniel david diego edward françois
        george giovanni hans henry jacques james javier john josé joseph juan jürgen klaus luca luis
        matthew michael miguel mohammed nicolas oliver pablo paul peter pierre rahul richard robert
        stefan thomas william wolfgang
    """.split(),
    (
        "cyrillic",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга светлана".split(),
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил сергей".split(),
    ("greek", "female"): "βασιλική δήμητρα ελένη κατερίνα μαρία σοφία".split(),
    ("greek", "male"): "γιάννης γιώργος δημήτρης κώστας νίκος χρήστος".split(),
}

# Honorifics that precede a name.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Lowercase surname suffixes that indicate gender.
GENDERED_ENDINGS = """
    ov ova ová ev eva ski ska sky skaya son dóttir a o
    ов ова ев ева ин ина ский ская
    ος ου ης η ας α
""".split()
