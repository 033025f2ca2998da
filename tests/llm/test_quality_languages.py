"""Plain prose passes the quality rules in any language. The texts are made up for the tests."""

import random

import pytest

from moodlake.llm import quality_rules

PROSE = {
    "en": "The old bridge was closed in the spring because the river had risen, and the people of the town had to take the ferry to work. It was slow, but most of them liked it. In the morning the captain sold coffee to those who came early, and the children counted the birds that followed the boat to the other side.",
    "de": "Die alte Brücke wurde im Frühling gesperrt, weil der Fluss gestiegen war, und die Leute aus der Stadt mussten mit der Fähre zur Arbeit fahren. Das war langsam, aber den meisten gefiel es. Am Morgen verkaufte der Kapitän Kaffee, und die Kinder zählten die Vögel, die dem Boot bis zu dem anderen Ufer folgten. Nicht alle kamen von dort zurück.",
    "fr": "Le vieux pont a été fermé au printemps parce que la rivière avait monté, et les gens de la ville ont dû prendre le bac pour aller au travail. C'était lent, mais la plupart des habitants aimaient cela. Le matin, le capitaine vendait du café, et les enfants comptaient les oiseaux qui suivaient le bateau en silence jusque sur l'autre rive.",
    "es": "El puente viejo se cerró en la primavera porque el río había subido, y la gente de la ciudad tuvo que tomar la barca para ir al trabajo. Era lenta, pero a casi todos les gustaba. Por la mañana el capitán vendía café, y los niños contaban las aves que seguían el barco hasta la otra orilla en silencio.",
    "it": "Il vecchio ponte è stato chiuso in primavera perché il fiume era salito, e la gente di città ha dovuto prendere il traghetto per andare a lavorare. Era lento, ma a molti piaceva. La mattina il capitano vendeva un caffè a chi arrivava presto, e i bambini contavano gli uccelli che seguivano la barca fino alla riva di fronte.",
    "pt": "A velha ponte foi fechada na primavera porque o rio tinha subido, e a gente da cidade teve de tomar o barco para ir ao trabalho. Era lento, mas quase todos gostavam. De manhã o capitão vendia café a quem chegava cedo, e as crianças contavam as aves que seguiam o barco até a outra margem do rio em silêncio.",
    "nl": "De oude brug werd in het voorjaar gesloten omdat het water van de rivier was gestegen, en de mensen uit de stad moesten met een veerboot naar het werk. Dat was langzaam, maar de meesten vonden het leuk. In de ochtend verkocht de kapitein koffie, en de kinderen telden de vogels die de boot volgden tot op de andere oever van het water.",
    "sv": "Den gamla bron stängdes på våren för att floden hade stigit, och folket i staden fick ta en färja till arbetet. Det var långsamt, men de flesta tyckte om det. På morgonen sålde kaptenen kaffe till dem som kom tidigt, och barnen räknade fåglarna som följde båten till den andra stranden. En av dem är nu kapten i hamnen.",
    "fi": "Vanha silta suljettiin keväällä, koska joki oli noussut, ja kaupungin väki joutui kulkemaan lautalla töihin. Se oli hidasta, mutta useimmat pitivät siitä. Aamulla kapteeni myi kahvia niille, jotka tulivat ajoissa, ja lapset laskivat lintuja, jotka seurasivat venettä toiselle rannalle. Syksyllä silta avattiin jälleen, mutta moni käytti yhä lauttaa, sillä siellä tapasi ystäviä ja sai istua hetken rauhassa ennen työpäivän alkua.",
    "ru": "Старый мост закрыли весной, потому что река поднялась, и жителям города пришлось ездить на работу на пароме. Это было медленно, но многим нравилось. Утром капитан продавал кофе тем, кто приходил рано, а дети считали птиц, которые летели за лодкой до другого берега. Осенью мост снова открыли, но многие по-прежнему ездили на пароме, потому что там можно было встретить друзей и немного посидеть в тишине.",
    "el": "Η παλιά γέφυρα έκλεισε την άνοιξη, γιατί το ποτάμι είχε ανέβει, και οι κάτοικοι της πόλης έπρεπε να πηγαίνουν στη δουλειά με το πλοίο. Ήταν αργό, αλλά στους περισσότερους άρεσε. Το πρωί ο καπετάνιος πουλούσε καφέ σε όσους έρχονταν νωρίς, και τα παιδιά μετρούσαν τα πουλιά που ακολουθούσαν τη βάρκα μέχρι την άλλη όχθη του ποταμού.",
    "hi": "पुराना पुल वसंत में बंद कर दिया गया क्योंकि नदी का पानी बढ़ गया था, और शहर के लोगों को नाव से काम पर जाना पड़ा। यह धीमा था, लेकिन अधिकतर लोगों को अच्छा लगा। सुबह नाविक जल्दी आने वालों को चाय बेचता था, और बच्चे उन पक्षियों को गिनते थे जो नाव के साथ दूसरे किनारे तक उड़ते थे।",
}


@pytest.fixture(scope="module")
def judged(spark):
    rng = random.Random(8)
    rows = []
    for language, text in PROSE.items():
        words = text.split()
        # The same words again in another order: long enough for a word histogram, without repeated phrases.
        rows += [(language, text), (language, text + " " + " ".join(rng.sample(words, len(words))))]
    lists = [w for text in PROSE.values() for w in text.split() if len(w) > 5 and w.isascii()]
    rows += [("list", " ".join(rng.choices(lists, k=110))), ("list", " | ".join(rng.choices(lists, k=110))), ("list", "7 %$ 11 #4 " * 3 + " ".join(map(str, range(200))))]
    return quality_rules.measure(spark.createDataFrame(rows, "name string, text string")).select("row.name", "*").drop("row").collect()


def test_prose_is_kept_in_every_language(judged):
    prose = [r for r in judged if r.name != "list"]
    assert len(prose) == 2 * len(PROSE) and {r.name: r.n_words for r in prose if not r.kept} == {}


def test_word_lists_and_tables_are_not(judged):
    assert [r.kept for r in judged if r.name == "list"] == [False] * 3
