"""Common given names by script and gender. Unisex names and names that are also common words are excluded."""

_NAMES = {
    ("latin", "female"): """
        Abigail Alice Amanda Angela Anna Barbara Beatriz Brigitte Carmen Carolina Catherine Charlotte Chloe Claire
        Claudia Cristina Deborah Diana Dorothy Elena Elizabeth Emily Emma Fatima Francesca Gabriela Giulia Hannah Helen
        Helga Ingrid Isabel Isabelle Jane Jennifer Jessica Julia Karen Katarzyna Laura Linda Lisa Lucia Margaret Maria
        Marie Marta Mary Melissa Michelle Monika Nancy Natalie Nicole Olivia Patricia Priya Rachel Rebecca Sabine
        Sandra Sarah Sophie Stephanie Susan Sylvie Teresa Ursula Valentina""",
    ("latin", "male"): """
        Ahmed Alejandro Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David
        Diego Dieter Edward Eric Fernando Francisco George Giovanni Giuseppe Hans Henry Jacob Jacques James Jason
        Javier Jeffrey John Jonathan Jorge Joseph Joshua Juan Kenneth Kevin Klaus Luis Manuel Matthew Michael Miguel
        Mohammed Nicholas Oliver Pablo Patrick Paul Pedro Peter Philippe Pierre Piotr Rahul Richard Robert Samuel
        Stefan Stephen Steven Thomas Timothy William Wolfgang""",
    ("cyrillic", "female"): """
        Александра Анастасия Анна Валентина Галина Дарья Екатерина Елена Ирина Ксения Людмила Марина Мария Наталья
        Оксана Ольга Полина Светлана Татьяна Юлия""",
    ("cyrillic", "male"): """
        Александр Алексей Андрей Борис Василий Виктор Владимир Дмитрий Евгений Иван Игорь Максим Михаил Николай Олег
        Павел Пётр Сергей Тарас Юрий""",
    (
        "greek",
        "female",
    ): "Αγγελική Αικατερίνη Αναστασία Βασιλική Δήμητρα Ελένη Ευαγγελία Ιωάννα Κωνσταντίνα Μαρία",
    (
        "greek",
        "male",
    ): "Αθανάσιος Βασίλειος Γεώργιος Γιάννης Γιώργος Δημήτρης Ιωάννης Κωνσταντίνος Νίκος Παναγιώτης",
}

GIVEN_NAMES = {group: names.split() for group, names in _NAMES.items()}
