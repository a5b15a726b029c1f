"""Word class lexicons used to distinguish PII from its surrounding context.

The lists are deliberately short: the tagger learns from the class feature and detects unlisted
names by word shape and context. A word listed in several classes is assigned to the first one.
"""

# Common English, German, French and Spanish words, plus common names from many countries.
_WORD_LISTS = {
    "function": """
        a about after again all also although an and any are as at be because been before between
        both but by can could did do does during each every few for from had has have he her here
        him his how however i if in into is it its just last later many me more most much must my
        never next no not now of off on once one only or other our out over please she should since
        so some soon still such than that the their them then there these they this those though
        three through to today tomorrow too two under until up us very was we were what when where
        whether which while who why will with without would yes yesterday yet you your
        aber als am auch auf aus bei bis bitte das dem den der des die ein eine einen er es für
        gestern hat heute ich ihr ihre im ist mein meine mit nach nicht noch oder sein sich sie sind
        über um und uns unser unsere vom war wir wird wurde zu zum zur
        à au aux avec ce cette chez dans elle en est et hier il je le les ma mais mon notre nous ou
        par pas pour que qui sa se ses son sur un une votre vous
        al ayer como con el ella fue ha hoy las lo los mi nuestra nuestro para pero por su una y
        d j l m s t""",
    "particle": "van von de del della di da dos du la bin ibn ter",
    "title": """mr mrs ms miss mx dr prof professor sir dame rev judge senator captain officer
        president mayor doctor herr herrn frau monsieur madame mme mlle docteur maître señor señora
        sr sra dra don doña""",
    "greeting": """dear hi hello thanks regards sincerely cheers yours hallo liebe lieber grüße gruß
        grüßen bonjour cher chère cordialement hola estimado estimada querido querida saludos""",
    "role": """
        applicant author buyer candidate client coach colleague customer defendant director driver
        editor employee engineer guest holder landlord lawyer manager member neighbour nurse owner
        passenger patient plaintiff recipient reporter seller sender spokesman spokeswoman student
        supervisor teacher tenant user witness aunt brother cousin daughter father friend husband
        mother sister uncle wife kunde kundin kollege kollegin mieter mitarbeiter patientin bruder
        schwester cliente collègue locataire frère sœur voisin paciente empleado hermano hermana""",
    "field": "name surname contact attn cc signed signature nom prénom nombre apellido absender",
    "act": """said says told asked answered called wrote replied added explained emailed phoned
        reported confirmed denied agreed requested ordered paid born died married lives works sagte
        schrieb fragte wohnt geboren dit écrit déclaré habite né née dijo escribió vive nació""",
    "street": """street st avenue ave road rd lane ln drive boulevard blvd court place way terrace
        close crescent square gardens highway parkway straße strasse str weg platz allee gasse""",
    "street_first": "rue chemin allée impasse quai calle avenida paseo plaza carrer via viale rua",
    "unit": "apt apartment flat suite unit floor",
    "calendar": """january february march april may june july august september october november
        december monday tuesday wednesday thursday friday saturday sunday christmas easter januar
        märz mai montag freitag janvier mars lundi enero marzo lunes""",
    "institution": """
        academy agency airlines airport association authority bank board bridge center centre church
        city club college commission committee company corp corporation council county cup
        department festival foundation gmbh government group hall hospital hotel house inc institute
        island lake library license licence llc ltd ministry motors mount museum news office park
        parliament party police prize river school services society station systems team theatre
        times tower union university valley""",
    "place": """
        africa america asia australia austria brazil britain canada china egypt england europe
        france germany india italy japan kenya mexico nigeria poland portugal russia spain sweden
        states california texas amsterdam barcelona beijing berlin boston chicago dublin hamburg
        köln lisbon london lyon madrid manchester moscow münchen paris rome sevilla sydney tokyo
        toronto vienna york new north south east west united san central national international
        royal""",
    "given": """
        aaron adam adrian ahmed aisha alan albert alejandro alex alexander alice alicia amanda amir
        amy ana andrea andreas andrew angela anita anna anne anthony antoine antonio arjun arthur
        barbara beatriz ben benjamin brian bruno camille carl carla carlos carmen carol caroline
        catherine charles charlotte chloe chris christian christine christopher claire clara claudia
        cristina daniel david deborah dennis diana diego dieter dmitri donald edward elena elizabeth
        emily emma eric eva fatima felix fernando francesca francisco françois frank gabriel gary
        george giovanni giulia gregory hannah hans harry hassan helen henry hiroshi hugo ian ibrahim
        ingrid irene isabel isabelle ivan jack jacob jacques james jan jane janet jason javier jean
        jeffrey jennifer jessica joão joe johann john jonathan jorge josé joseph joshua juan julia
        julie jürgen karen karl kate katharina katherine kenji kevin klaus lars laura lena leon li
        linda lisa louis louise lucas lucía lucy luis lukas manuel marc marco margaret maria maría
        marie mario mark marta martin mary matthew mehmet mei melissa michael michel michelle miguel
        mike mohamed mohammed monika nadia nancy natalia nathalie nicholas nicolas nicole nina noah
        olga oliver olivia omar pablo patricia patrick paul paula pedro peter petra philippe pierre
        piotr priya rachel rafael rahul raj rebecca richard robert roberto rosa ruth ryan sabine
        samuel sandra sara sarah scott sean sebastian sergei simon sofia sophie stefan stephanie
        stephen steve steven susan teresa thomas tim timothy tom ursula victor victoria walter wei
        william wolfgang yuki yusuf zoe""",
    "family": """
        adams ali allen álvarez anderson baker bauer becker bernard brown campbell carter chen clark
        collins costa davies davis díaz dubois dupont durand edwards evans fernández ferrari fischer
        garcia garcía gómez gonzalez gonzález gupta harris hernandez hernández hoffmann hughes
        ivanov jackson jensen jiménez johnson jones kelly khan kim koch kowalski kumar laurent lee
        lefebvre leroy lewis liu lopez lópez martinez martínez meyer miller mitchell moore moreau
        moreno morgan morris müller murphy nelson nguyen novak o'brien o'connor parker patel pereira
        pérez phillips richter roberts robinson rodriguez rodríguez rossi ruiz sánchez santos sato
        schmidt schneider schulz sharma silva singh smith stewart sullivan suzuki tanaka taylor
        thompson torres turner wagner walker wang watson weber williams wilson wright yamamoto yang
        zhang""",
}

CLASSES = {name: tuple(words.split()) for name, words in _WORD_LISTS.items()}

# Suffixes of compound street names in German, Dutch and the Nordic languages.
STREET_SUFFIXES = tuple(
    "straße strasse str weg platz allee gasse damm ufer straat laan gracht gatan vägen vej".split()
)
