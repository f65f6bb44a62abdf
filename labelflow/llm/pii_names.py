"""Reference data for detecting person names and generating surrogate surnames."""

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Chloé Claudia Elena Elizabeth Emily Emma Fatima "
        "Françoise Gabriela Giulia Ingrid Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa "
        "Lucía Margaret Maria Marie Mary María Monika Nancy Olivia Patricia Priya Sabine Sarah Sofia Sophie "
        "Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Ahmed Alejandro Andreas Andrew Anthony Antonio Bob Carlos Charles Christopher Daniel David Diego Edward "
        "François George Giovanni Hans Henry Jacques James Javier John Joseph José Juan Jürgen Kevin Klaus Luis "
        "Matthew Michael Miguel Mohammed Nicolas Pablo Paul Peter Pierre Rahul Richard Robert Stefan Thomas William"
    ).split(),
    ("cyrillic", "female"): (
        "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия"
    ).split(),
    ("cyrillic", "male"): (
        "Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей"
    ).split(),
    (
        "greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Titles that indicate the next word is a name.
HONORIFICS = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Mme Señor Señora".split()

# Gendered surname endings, as (masculine, feminine) pairs.
GENDERED_ENDINGS = [
    ("ов", "ова"),
    ("ев", "ева"),
    ("ин", "ина"),
    ("ский", "ская"),
    ("ης", "η"),
    ("ος", "ου"),
]

# A surrogate surname consists of a prefix, zero or more syllables, and a masculine or neutral suffix.
SURNAME_PARTS = {
    "latin": {
        "beginnings": "Ald Ash Bram Cald Dun Elm Fair Gar Hal Kel Lang Mar Nor Pem Rad Sel Thorn Wes".split(),
        "consonants": "bdlmnrstv",
        "vowels": "aeio",
        "endings": "berg by dale field ford ham ley man more son ton well wick wood".split(),
    },
    "cyrillic": {
        "beginnings": "Бел Вол Гор Дуб Жар Зим Кам Лес Мор Ник Сок Тих".split(),
        "consonants": "бвдклмнрст",
        "vowels": "аеио",
        "endings": "ов ин ский".split(),
    },
    "greek": {
        "beginnings": "Αλεξ Βλαχ Γαλ Δημ Καρ Λαμπ Μαρ Νικ Παπ Σταυρ".split(),
        "consonants": "δκλμνρστ",
        "vowels": "αειο",
        "endings": "άκης ίδης ιάδης".split(),
    },
}
