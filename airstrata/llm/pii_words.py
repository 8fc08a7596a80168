"""English word classes for the PII tagger, so that what it learns about one word generalises to the whole class."""

WORD_CLASSES = {
    "given": """aaron adam ahmed aisha alan albert alex alexander ali alice amanda amy ana andrea andrew angela anna
        anne anthony antonio barbara ben benjamin betty bob brian carlos carmen carol catherine charles charlotte chen
        chloe chris christine christopher claire daniel david deborah diana diego donald dorothy edward elena elizabeth
        emily emma eric eva fatima francesca frank gary george giovanni hannah hans harry hassan helen henry hiroshi ian
        isabel ivan jack jacob james jane jason jean jeffrey jennifer jessica joe john jonathan jorge jose josé joseph
        joshua juan julia julie karen kate katherine kenneth kevin laura lauren linda lisa liam luca lucy luis marco
        margaret maria marie mark martin mary matthew mei melissa michael michelle miguel mike mohammed muhammad nancy
        natalia nicholas nicole nina noah olga oliver olivia omar pablo patricia patrick paul pedro peter philip pierre
        priya rachel rahul raj rebecca richard robert ruth ryan sam samuel sandra sara sarah scott sean simon sofia
        sophie stefan stephanie stephen steve steven susan thomas timothy tom victor wei william yuki""",
    "honorific": "mr mrs ms miss mx dr prof professor sir madam judge nurse officer captain rev",
    "greeting": "dear hi hello thanks regards sincerely cheers",
    "person": """name fullname full_name firstname first_name lastname last_name surname patient customer client
        employee applicant author tenant owner holder cardholder witness defendant plaintiff passenger guest student
        colleague neighbour neighbor manager son daughter wife husband mother father brother sister friend attn
        recipient""",
    "speaks": """said says wrote writes told asked replied explained added lives lived resides works worked joined died
        married complained testified called emailed phoned reported confirmed requested""",
    "spoken to": "ask contact meet met thank thanked email invite invited interviewed hired named",
    "done by": "signed written reviewed approved prepared submitted treated witnessed",
    "befalls": "admitted arrested diagnosed discharged promoted sentenced injured appointed aged",
    "particle": "van von der de da di del bin al",
    "road": """street st road rd avenue ave lane ln drive boulevard blvd way court ct place square terrace close
        crescent""",
    "dwelling": "apt apartment suite flat unit",
    "body": """team support service services department office group inc ltd llc corp company university college school
        hospital bank institute foundation center centre council committee club museum library airport station hotel
        hall park bridge river city county states kingdom license licence act policy report system edition times
        news""",
    "phone": "call tel telephone phone fax mobile cell ring dial text reach reached",
    "identity": "ssn passport security insurance taxpayer nino",
    "birth": "born birth birthday birthdate dob d.o.b date_of_birth birth_date",
    "month": """january february march april may june july august september october november december jan feb mar apr
        jun jul aug sep sept oct nov dec""",
    "weekday": "monday tuesday wednesday thursday friday saturday sunday yesterday today tomorrow",
    "small": """the a an this that these our your my his her their its we you he she they it i in on at to of for from
        by with and or but if when after before please as is was are were be has have had not then last next new""",
    "digest": "commit checksum revision sha sha1 sha256 md5 hash digest etag uuid",
}

# Any other word with one of these suffixes (e.g. `DB_PASSWORD`, `apiKey`) is treated as the name of a secret.
SECRET_SUFFIXES = (
    "key",
    "token",
    "secret",
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "_pass",
    "credentials",
    "bearer",
)
